"""Table operators (DataFrame -> DataFrame) for corpus, links, metrics, models and scoring."""
