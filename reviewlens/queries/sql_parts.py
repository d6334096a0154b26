"""Shared pieces of the reference SQL (DuckDB dialect) that states what the
named jobs return. The tables are views named after the Parquet tables."""

from reviewlens.functions.text import KEYWORD_STOP_WORDS, WHITESPACE_CHARS, WS_CLASS

# The white-space characters as a SQL string literal, for trim(text, chars).
WS_CHARS = "'" + WHITESPACE_CHARS + "'"

# Regular-expression class of white space (RE2 accepts the same escapes).
WS_RE = WS_CLASS

KEYWORD_STOPS = "[" + ", ".join(f"'{w}'" for w in KEYWORD_STOP_WORDS) + "]"


def keyword_tokens_sql(text: str) -> str:
    """Keyword tokens of ``text`` as a DuckDB list expression."""
    kept = f"regexp_replace(lower(coalesce({text}, '')), '[^\\p{{L}}\\p{{N}}_{WS_RE}]', '', 'g')"
    return (f"list_filter(string_split_regex({kept}, '[{WS_RE}]+'), "
            f"lambda t: length(t) > 2 AND NOT list_contains({KEYWORD_STOPS}, t))")


def lexicon_tokens_sql(text: str) -> str:
    """Lexicon tokens of ``text`` as a DuckDB list expression."""
    cut = f"regexp_replace(lower(coalesce({text}, '')), '[''\\x{{2019}}]', '', 'g')"
    return f"list_filter(string_split_regex({cut}, '[^\\p{{L}}\\p{{N}}]+'), lambda t: t <> '')"


def normalized_sql(text: str) -> str:
    """Theme-step normalised text as a DuckDB expression."""
    return (f"CASE WHEN {text} IS NULL OR trim({text}, {WS_CHARS}) = '' THEN '' "
            f"ELSE regexp_replace(lower({text}), '[^a-z{WS_RE}]', ' ', 'g') END")


def polarity_cte(docs: str, key: str, text: str) -> str:
    """CTEs ending in ``polarity(key, polarity)`` for every row of ``docs``."""
    return f"""
_lex_tok AS (
    SELECT {key} AS k, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
    FROM (SELECT {key}, {lexicon_tokens_sql(text)} AS toks FROM {docs})
),
_lex_win AS (
    SELECT k, pos, tok,
           lag(tok, 1) OVER (PARTITION BY k ORDER BY pos) AS p1,
           lag(tok, 2) OVER (PARTITION BY k ORDER BY pos) AS p2
    FROM _lex_tok
),
_lex_val AS (
    SELECT w.k,
           greatest(-1.0, least(1.0,
               s.polarity * coalesce(i.intensity, 1.0)
               * CASE WHEN n1.word IS NOT NULL OR (i.word IS NOT NULL AND n2.word IS NOT NULL)
                      THEN -0.5 ELSE 1.0 END)) AS v
    FROM _lex_win w
    JOIN lexicon s ON s.kind = 'sentiment' AND s.word = w.tok
    LEFT JOIN lexicon i ON i.kind = 'intensifier' AND i.word = w.p1
    LEFT JOIN lexicon n1 ON n1.kind = 'negation' AND n1.word = w.p1
    LEFT JOIN lexicon n2 ON n2.kind = 'negation' AND n2.word = w.p2
),
polarity AS (
    SELECT d.{key} AS k, coalesce(round(avg(v.v), 12), 0.0) AS polarity
    FROM {docs} d LEFT JOIN _lex_val v ON v.k = d.{key}
    GROUP BY d.{key}
)"""


def content_cte(docs: str, key: str, text: str) -> str:
    """CTEs ending in ``lemmatized(k, tokens, cleaned_text)`` for ``docs``:
    content words (stop words and short tokens removed), lemmatised."""
    return f"""
_ct_raw AS (
    SELECT {key} AS k, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
    FROM (SELECT {key}, string_split_regex({normalized_sql(text)}, '[{WS_RE}]+') AS toks FROM {docs})
),
_ct_kept AS (
    SELECT r.k, r.pos, coalesce(l.lemma, r.tok) AS tok
    FROM _ct_raw r LEFT JOIN lemmas l ON l.word = r.tok
    WHERE length(r.tok) > 2 AND r.tok NOT IN (SELECT word FROM stop_words)
),
lemmatized AS (
    SELECT d.{key} AS k,
           coalesce(t.tokens, []::VARCHAR[]) AS tokens,
           coalesce(array_to_string(t.tokens, ' '), '') AS cleaned_text
    FROM {docs} d
    LEFT JOIN (SELECT k, list(tok ORDER BY pos) AS tokens FROM _ct_kept GROUP BY k) t ON t.k = d.{key}
)"""


def terms_cte(source: str = "lemmatized", corpus: str = "NULL") -> str:
    """CTE ``terms(c, k, term)`` of unigram and bigram occurrences of the
    non-blank documents of ``source``; ``c`` is the corpus key."""
    return f"""
_tm_tok AS (
    SELECT {corpus} AS c, k, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS pos
    FROM {source} WHERE cleaned_text <> ''
),
terms AS (
    SELECT c, k, tok AS term FROM _tm_tok
    UNION ALL
    SELECT a.c, a.k, a.tok || ' ' || b.tok FROM _tm_tok a
    JOIN _tm_tok b ON b.k = a.k AND b.pos = a.pos + 1
)"""


def tfidf_cte(docs_source: str = "lemmatized", corpus: str = "NULL", features: int = 100) -> str:
    """CTEs ending in ``weights(c, k, term, weight)`` and ``vocab(c, rank, term, occurrences)``."""
    return terms_cte(docs_source, corpus) + f""",
_tf_docs AS (SELECT {corpus} AS c, k FROM {docs_source} WHERE cleaned_text <> ''),
_tf_n AS (SELECT c, count(*) AS n FROM _tf_docs GROUP BY c),
_tf_occ AS (SELECT c, term, count(*) AS occurrences FROM terms GROUP BY c, term),
vocab AS (
    SELECT * FROM (
        SELECT c, row_number() OVER (PARTITION BY c ORDER BY occurrences DESC, term) AS rank,
               term, occurrences
        FROM _tf_occ)
    WHERE rank <= {features}
),
_tf_cnt AS (
    SELECT t.c, t.k, t.term, count(*) AS tf FROM terms t
    JOIN vocab v ON v.c IS NOT DISTINCT FROM t.c AND v.term = t.term
    GROUP BY t.c, t.k, t.term
),
_tf_df AS (SELECT c, term, count(*) AS df FROM _tf_cnt GROUP BY c, term),
_tf_raw AS (
    SELECT x.c, x.k, x.term, x.tf * (ln((1 + n.n) / (1 + d.df)) + 1) AS raw
    FROM _tf_cnt x
    JOIN _tf_df d ON d.c IS NOT DISTINCT FROM x.c AND d.term = x.term
    JOIN _tf_n n ON n.c IS NOT DISTINCT FROM x.c
),
weights AS (
    SELECT c, k, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY c, k)) AS weight FROM _tf_raw
)"""
