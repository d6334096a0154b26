"""Word tables as in-plan lookups.

Parameter tables such as the lexicon, lemma list and stop words are
vocabularies, which don't grow with the reviews. They are read once on the
driver and embedded in the plan as literal maps or arrays, so every token lookup
runs inside the scan's stage with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_map(table: DataFrame, key: str, value: str, value_type: str = "string",
             where: Column | None = None) -> Column:
    """A literal map ``key -> value`` built from a small table."""
    if where is not None:
        table = table.filter(where)
    rows = table.select(key, value).filter(F.col(key).isNotNull()).collect()
    pairs = {r[0]: r[1] for r in rows}
    if not pairs:
        return F.create_map().cast(f"map<string,{value_type}>")
    keys = F.array(*[F.lit(k) for k in pairs])
    values = F.array(*[F.lit(v).cast(value_type) for v in pairs.values()])
    return F.map_from_arrays(keys, values)


def word_list(table: DataFrame, column: str = "word") -> list[str]:
    """The distinct non-null words of a small table, sorted."""
    rows = table.select(column).filter(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)
