"""DuckDB reference SQL for batch inference with the stub model."""

from spark_digest.queries.steps_sql import clean_whitespace_sql

STUB_MODEL_RESPONSES = f"""
    SELECT doc_id, 'summarize: ' || tidy AS prompt,
        array_to_string(string_split(tidy, ' ')[:600], ' ') AS summary
    FROM (SELECT doc_id, nullif({clean_whitespace_sql("text")}, '') AS tidy FROM articles)
"""
