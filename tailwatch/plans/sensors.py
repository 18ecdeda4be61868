"""Queries that parse, ingest and validate the sensor archive."""

from pyspark.sql import DataFrame, SparkSession

from tailwatch.jobs.archive import compact_archive, ingest_archive
from tailwatch.jobs.corrections import DAILY_MEANS, merge_sensor_files
from tailwatch.jobs.quarantine import quarantine_lines
from tailwatch.operators import sensor_health
from tailwatch.operators.readings import READING_COLUMNS, daily_means, parse_readings
from tailwatch.plans.common import split_into_two_loads, create_scratch_store
from tailwatch.sources.inputs import Inputs
from tailwatch.sources.sensor_folder import read_sensor_folder

NAMED_FILES_SQL = r"""
SELECT *,
       regexp_extract(file_path, '[^/]*$') AS file_name,
       nullif(regexp_extract(file_path, '([^-/]+-[^-/]+)\.csv$', 1), '') AS aircraftid
FROM sensor_files
"""

SENSOR_LINES_SQL = rf"""
SELECT *,
       CASE WHEN aircraftid IS NULL THEN 'bad_file_name'
            WHEN len(string_split(line, ';')) < 3 THEN 'short_line'
            WHEN timeid IS NULL THEN 'bad_date'
            WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value' END AS reason
FROM (
  SELECT *,
         split_part(split_part(line, ';', 1), ' ', 1) AS day_text,
         trim(split_part(line, ';', 3), ' ') AS value_text,
         CASE WHEN regexp_full_match(day_text, '\d\d\d\d-\d\d?-\d\d?') AND day_text >= '0001'
              THEN try_cast(day_text AS DATE) END AS timeid,
         CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN try_cast(value_text AS DOUBLE) END AS value
  FROM (
    SELECT * EXCLUDE (content, texts),
           generate_subscripts(texts, 1)::INT AS line_no,
           regexp_replace(unnest(texts), '\r$', '') AS line
    FROM (SELECT *, string_split(content, chr(10)) AS texts FROM ({NAMED_FILES_SQL}))
  )
  WHERE line_no > 1 AND line <> ''
)
"""

READINGS_SQL = f"SELECT * FROM ({SENSOR_LINES_SQL}) WHERE reason IS NULL"


def sensor_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line of the sensor files into a typed reading."""
    return parse_readings(Inputs(spark, data_dir).files).select(READING_COLUMNS)


SENSOR_CSV_SCAN_SQL = (
    f"SELECT file_path, line_no, aircraftid, timeid, value FROM ({READINGS_SQL})"
)


def sensor_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed sensor lines with their file path, line number and reject reason."""
    return quarantine_lines(
        create_scratch_store(spark, "rejects"), Inputs(spark, data_dir).files
    )


SENSOR_LINE_REJECTS_SQL = f"""
SELECT file_path, line_no, line, reason FROM ({SENSOR_LINES_SQL}) WHERE reason IS NOT NULL
"""


def daily_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sensor reading per aircraft and day."""
    return daily_means(Inputs(spark, data_dir).files)


DAILY_SENSOR_AVG_SQL = f"""
SELECT timeid, aircraftid, count(*) AS n_readings, fsum(value) / count(*) AS sensor_avg
FROM ({READINGS_SQL}) GROUP BY ALL
"""


def sensor_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive into a readings table and return per-file ingestion statistics."""
    return ingest_archive(
        create_scratch_store(spark, "archive"), Inputs(spark, data_dir).files
    )


SENSOR_ARCHIVE_INGEST_SQL = f"""
SELECT file_path, f.aircraftid,
       count(line_no) - count(reason) AS n_readings,
       count(reason) AS n_rejected,
       min(timeid) FILTER (reason IS NULL) AS first_day,
       max(timeid) FILTER (reason IS NULL) AS last_day
FROM ({NAMED_FILES_SQL}) f LEFT JOIN ({SENSOR_LINES_SQL}) USING (file_path)
GROUP BY ALL
"""


def sensor_folder_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into large files and compute daily means from the compacted output."""
    folder = compact_archive(
        create_scratch_store(spark, "compaction"), Inputs(spark, data_dir).files
    )
    return daily_means(read_sensor_folder(spark, folder))


def daily_sensor_avg_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily means over two batches; a redelivered file replaces its earlier version."""
    store = create_scratch_store(spark, "daily-means")
    for batch_df in split_into_two_loads(Inputs(spark, data_dir).files, "arrived_at"):
        merge_sensor_files(store, batch_df)
    return store.read(DAILY_MEANS)


DAILY_SENSOR_AVG_MERGE_SQL = f"""
SELECT timeid, aircraftid, count(DISTINCT file_path) AS n_files, count(*) AS n_readings,
       avg(value) AS sensor_avg
FROM ({READINGS_SQL})
WHERE file_path IN (
  SELECT first(file_path ORDER BY arrived_at DESC, file_path DESC)
  FROM ({NAMED_FILES_SQL}) GROUP BY file_name
)
GROUP BY ALL
"""


def sensor_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight files delivered more than once, as either duplicates or corrections."""
    return sensor_health.find_redeliveries(Inputs(spark, data_dir).files)


SENSOR_REDELIVERIES_SQL = f"""
SELECT file_name, count(*) AS n_deliveries, count(DISTINCT [content]) AS n_versions,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       first(file_path ORDER BY arrived_at DESC, file_path DESC) AS latest_path
FROM ({NAMED_FILES_SQL}) GROUP BY file_name HAVING count(*) > 1
"""


def recorder_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and rate of rejected lines per on-board recorder."""
    return sensor_health.recorder_fault_rates(Inputs(spark, data_dir).files)


RECORDER_FAULT_RATES_SQL = f"""
SELECT recorder_id, count(*) AS n_files, count(*) FILTER (n_readings = 0) AS n_useless_files,
       sum(n_readings)::BIGINT AS n_readings, sum(n_rejected)::BIGINT AS n_rejected,
       sum(n_rejected) / nullif(sum(n_readings + n_rejected), 0) AS reject_rate
FROM ({SENSOR_ARCHIVE_INGEST_SQL}) JOIN sensor_files USING (file_path)
GROUP BY recorder_id
"""


def flight_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-flight summary statistics for detecting spikes and stuck sensors."""
    return sensor_health.summarize_flights(Inputs(spark, data_dir).files)


FLIGHT_SENSOR_SUMMARY_SQL = f"""
SELECT file_path, aircraftid, count(*) AS n_readings, avg(value) AS value_avg,
       min(value) AS value_min, max(value) AS value_max, stddev_samp(value) AS value_std,
       max(step) AS max_step, count(*) > 1 AND min(value) = max(value) AS stuck
FROM (
  SELECT *, abs(value - lag(value) OVER (PARTITION BY file_path ORDER BY line_no)) AS step
  FROM ({READINGS_SQL})
)
GROUP BY file_path, aircraftid
"""


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily means that deviate from the aircraft's trailing four-week baseline."""
    return sensor_health.detect_anomalies(daily_means(Inputs(spark, data_dir).files))


SENSOR_ANOMALIES_SQL = f"""
WITH means AS ({DAILY_SENSOR_AVG_SQL})
SELECT d.timeid, d.aircraftid, d.sensor_avg, count(b.timeid) AS n_baseline,
       avg(b.sensor_avg) AS baseline_avg, stddev_samp(b.sensor_avg) AS baseline_std,
       n_baseline >= 7 AND abs(d.sensor_avg - baseline_avg) > 3 * baseline_std AS anomalous
FROM means d
LEFT JOIN means b ON b.aircraftid = d.aircraftid AND d.timeid - b.timeid BETWEEN 1 AND 28
GROUP BY d.timeid, d.aircraftid, d.sensor_avg
"""


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reading quantiles (normal range and median) per aircraft and month."""
    return sensor_health.estimate_monthly_quantiles(Inputs(spark, data_dir).files)


def approx_reporting_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily counts of distinct reporting aircraft and flights over the trailing week."""
    return sensor_health.estimate_reporting_activity(Inputs(spark, data_dir).files)
