"""Ready-made jobs: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the tracker's tables as
``{name}.parquet``: ``archive_lines``, ``topic_messages``, the stored
``sentiment``, ``tag_sentiment`` and ``word_sentiment`` histories,
``lexicon``, ``track_terms`` and ``rated_posts``.
"""
