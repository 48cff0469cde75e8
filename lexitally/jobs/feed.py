"""Jobs over the raw JSON article feed.

Each job has, beside it, a DuckDB query stating what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.common import FEED, TEXT
from lexitally.operators import counts, quality
from lexitally.plans.reports import VOCABULARY_PREFIX
from lexitally.plans.routing import route_feed
from lexitally.sources.corpus import read_table, spread
from lexitally.sources.snapshots import read_snapshot, write_snapshot
from lexitally.sources.storage import new_work_dir

# Feed records whose payload is a JSON object, with typed fields, in DuckDB.
_PARSED_SQL = """
parsed AS (
  SELECT record_id, batch_id, received_at, payload::JSON AS j
  FROM feed_records
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'),
typed AS (
  SELECT record_id, batch_id, received_at,
         CASE WHEN json_type(j, '$.label') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(j, '$.label') AS INTEGER) END AS label,
         CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
         CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END
           AS description,
         CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN json_extract_string(j, '$.source') END AS source,
         CASE WHEN json_type(j, '$.split') = 'VARCHAR' THEN json_extract_string(j, '$.split') END AS split,
         CASE WHEN json_type(j, '$.published') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(j, '$.published') AS TIMESTAMPTZ) END AS published_at
  FROM parsed)"""


def records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into parsed and quarantine tables; return the parsed."""
    work = new_work_dir(spark, "records")
    routed = route_feed(read_table(spark, data_dir, FEED), f"{work}/parsed", f"{work}/quarantine")
    return spark.read.parquet(routed.clean_path)


RECORDS_SCAN_SQL = f"""
WITH {_PARSED_SQL}
SELECT * FROM typed
"""


def feed_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: parsed, quarantined and description-less records,
    and receipt times."""
    return quality.feed_batch_quality(read_table(spark, data_dir, FEED))


FEED_BATCH_QUALITY_SQL = """
WITH r AS (
  SELECT batch_id, received_at,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' END, false) AS parsed,
         payload
  FROM feed_records)
SELECT batch_id, count(*)::BIGINT AS n_records,
       (count(*) FILTER (WHERE parsed))::BIGINT AS n_parsed,
       (count(*) FILTER (WHERE NOT parsed))::BIGINT AS n_quarantined,
       (count(*) FILTER (WHERE parsed AND coalesce(CASE WHEN parsed THEN json_type(payload::JSON, '$.description') END,
                                                   'NULL') <> 'VARCHAR'))::BIGINT
         AS n_no_text,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM r GROUP BY batch_id
"""


def records_vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary snapshot of the descriptions of parsed feed records."""
    work = new_work_dir(spark, "records-vocabulary")
    routed = route_feed(read_table(spark, data_dir, FEED), f"{work}/parsed", f"{work}/quarantine")
    parsed = spread(spark.read.parquet(routed.clean_path).select(TEXT))
    path = write_snapshot(counts.word_counts(parsed, TEXT), work, VOCABULARY_PREFIX)
    return read_snapshot(spark, path)


RECORDS_VOCABULARY_REPORT_SQL = f"""
WITH {_PARSED_SQL}
SELECT word, count(*)::BIGINT AS word_count
FROM (SELECT unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM typed)
GROUP BY word
"""
