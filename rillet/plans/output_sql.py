"""Reference SQL for the text round trips, written for DuckDB over views named after the tables.

Each constant is named for what the read-back holds; tests compare them with
the Spark jobs row for row.
"""

from rillet.plans.file_sql import EXTERNAL_TABLE_SQL
from rillet.plans.score_sql import AVG_SCORE_BY_BAND_STRUCT_SQL
from rillet.plans.stock_sql import rating_ctes
from rillet.plans.word_sql import WORD_COUNT_SQL

TEXT_SCAN_SQL = "SELECT value FROM text_lines"

TSV_SINK_SQL = EXTERNAL_TABLE_SQL

KEYVALUE_SINK_SQL = f"SELECT word AS key, count AS value FROM ({WORD_COUNT_SQL})"

# Text holds null as an empty field, so an empty gender reads back as null.
BAND_PARTITIONED_SINK_SQL = (
    f"SELECT band, NULLIF(gender, '') AS gender, avg_score FROM ({AVG_SCORE_BY_BAND_STRUCT_SQL})"
)

SORTED_OUTPUT_SQL = WORD_COUNT_SQL

MERGE_JOIN_KEYS_SQL = (
    f"WITH {rating_ctes()} SELECT coalesce(p_stock_symbol, d_stock_symbol) AS stock_symbol,"
    " coalesce(p_year, d_year) AS year, prating, drating FROM rating_full_join"
)
