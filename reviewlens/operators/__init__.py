"""DataFrame-to-DataFrame operators: cleaning, sentiment, summaries, terms,
themes, insights and warehouse shaping."""
