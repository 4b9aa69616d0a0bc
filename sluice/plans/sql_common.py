"""DuckDB SQL fragments shared by the reference SQL of several jobs.

The jobs run on Spark; these statements describe the same results in DuckDB over the input tables
(registered as views under their table names) and serve as independent checks.
"""

# Wire body -> payload text in DuckDB: CR/LF removed, padded standard base64, valid UTF-8, else null.
DECODED_BODY_DUCKDB = (
    "try(decode(from_base64(CASE WHEN length(stripped) % 4 = 0 "
    "AND regexp_matches(stripped, '^[A-Za-z0-9+/]*={0,2}$') THEN stripped END)))"
)

# bus_messages with the stripped base64 text and the decoded payload text.
DECODED_BUS_DUCKDB = f"""
SELECT *, {DECODED_BODY_DUCKDB} AS decoded_text
FROM (SELECT *, regexp_replace(try(decode(body)), '[\\r\\n]', '', 'g') AS stripped FROM bus_messages)
"""
