"""Reference statements of the read-only jobs in plain SQL (DuckDB dialect).

They restate what each job returns, written independently of the Spark
code, over the landed tables registered as views under their own names
(``scan_feed``, ``parcel_feed``, ``location_feed``, ``step_vocabulary``).
Tests run both and compare. Defaults match ``BuildConfig``: key salt 's',
history floor 2026-06-01.
"""

from __future__ import annotations

# Text after the URN's last colon; null for a null or empty URN.
def _tail(expr: str) -> str:
    return f"CASE WHEN nullif({expr}, '') IS NULL THEN NULL ELSE regexp_extract({expr}, '[^:]*$') END"


def _key(*parts: str) -> str:
    """Salted MD5 surrogate key: 's' and each part as text (null as '_null_'), '|'-joined."""
    texts = " || '|' || ".join(f"coalesce(CAST({p} AS VARCHAR), '_null_')" for p in parts)
    return f"md5('s' || '|' || {texts})"


def _secs(ts: str) -> str:
    return f"(epoch_us({ts}) // 1000000)"


def _hours(a: str, b: str) -> str:
    return f"(({_secs(b)} - {_secs(a)}) / 3600.0)"


def _utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


FLOOR = "DATE '2026-06-01'"

# Payload: the record as compact JSON of every column but fetched_at, keys
# sorted, null fields omitted.
PAYLOAD_COLUMNS = (
    "action", "biz_location", "biz_step", "disposition", "epc_list", "event_id", "event_time",
    "event_time_zone_offset", "event_type", "extra_json", "feed_offset", "read_point", "record_time",
)
_PAYLOAD = "'{' || concat_ws(',', " + ", ".join(
    f"CASE WHEN f.{c} IS NOT NULL THEN '\"{c}\":' || to_json(f.{c}) END" for c in PAYLOAD_COLUMNS
) + ") || '}'"

CLASSIFIED_CTE = f"""
flat AS (
    SELECT
        f.feed_offset,
        f.event_id,
        {_tail('f.epc_list[1]')} AS parcel_id,
        f.event_time,
        f.record_time,
        {_tail('f.biz_step')} AS biz_step,
        {_tail('f.disposition')} AS disposition,
        {_tail('f.biz_location.id')} AS location_gln,
        {_tail('f.read_point.id')} AS read_point,
        f.fetched_at AS landed_at,
        TRY_CAST(f.event_time AS TIMESTAMPTZ) AS event_ts,
        TRY_CAST(f.record_time AS TIMESTAMPTZ) AS record_ts,
        {_PAYLOAD} AS payload
    FROM scan_feed AS f
),
classified AS (
    SELECT *,
        CASE
            WHEN feed_offset IS NULL OR feed_offset = 0 THEN 'missing_feed_offset'
            WHEN event_id IS NULL OR event_id = '' THEN 'missing_event_id'
            WHEN parcel_id IS NULL OR parcel_id = '' THEN 'missing_parcel_id'
            WHEN event_ts IS NULL THEN 'missing_event_time'
            WHEN record_ts IS NULL THEN 'missing_record_time'
            WHEN biz_step IS NULL OR biz_step = '' THEN 'missing_biz_step'
            WHEN disposition IS NULL OR disposition = '' THEN 'missing_disposition'
            WHEN location_gln IS NULL OR location_gln = '' THEN 'missing_location_gln'
        END AS violation
    FROM flat
),
raw AS (
    SELECT feed_offset, event_id, parcel_id, event_ts AS event_time, record_ts AS record_time,
           biz_step, disposition, location_gln, read_point, landed_at
    FROM classified
    WHERE violation IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY feed_offset DESC, landed_at DESC, record_ts DESC, event_ts DESC,
            parcel_id DESC NULLS LAST, biz_step DESC NULLS LAST, disposition DESC NULLS LAST,
            location_gln DESC NULLS LAST, read_point DESC NULLS LAST) = 1
)"""

QUARANTINE_CTE = """
quarantine AS (
    SELECT coalesce(nullif(event_id, ''), sha1(payload)) AS quarantine_key, violation, payload,
           feed_offset, event_id, event_ts AS event_time, record_ts AS record_time, landed_at
    FROM classified
    WHERE violation IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(nullif(event_id, ''), sha1(payload))
        ORDER BY feed_offset DESC NULLS LAST, landed_at DESC, payload DESC) = 1
)"""

MASTER_CTE = f"""
parcels AS (
    SELECT parcel_id, merchant_id, merchant_name, merchant_segment, merchant_tier, service_level,
           CAST(weight_kg AS DOUBLE) AS weight_kg, origin_gln, destination_gln,
           TRY_CAST(promised_delivery_at AS TIMESTAMPTZ) AS promised_delivery_ts
    FROM parcel_feed
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY snapshot_at DESC) = 1
),
locations AS (
    SELECT gln AS location_gln, name AS location_name, location_type, city, country
    FROM location_feed
    QUALIFY row_number() OVER (PARTITION BY gln ORDER BY snapshot_at DESC) = 1
),
steps AS (
    SELECT DISTINCT biz_step, disposition, step_label, step_category, is_terminal,
           CAST(step_sequence AS INTEGER) AS step_sequence
    FROM step_vocabulary
)"""

MODEL_CTE = f"""
stg AS (
    SELECT event_id, parcel_id, event_time AS event_ts, {_utc_date('event_time')} AS event_date,
           record_time AS record_ts, biz_step, disposition, location_gln, read_point
    FROM raw
),
dim_location AS (
    SELECT {_key('location_gln')} AS location__sk, location_gln, location_name, location_type, city, country,
           coalesce(location_type = 'hub', false) AS is_hub
    FROM locations
),
dim_biz_step AS (
    SELECT {_key('biz_step', 'disposition')} AS biz_step__sk, biz_step, disposition, step_label, step_category,
           is_terminal, step_sequence
    FROM steps
),
dim_parcel AS (
    SELECT {_key('parcel_id')} AS parcel__sk, {_key('merchant_id')} AS merchant__fk,
           {_key('origin_gln')} AS origin_location__fk, {_key('destination_gln')} AS destination_location__fk,
           parcel_id, service_level, weight_kg,
           CASE WHEN weight_kg < 2 THEN 'light' WHEN weight_kg < 10 THEN 'medium' ELSE 'heavy' END AS weight_band,
           origin_gln, destination_gln, promised_delivery_ts
    FROM parcels
),
dim_merchant AS (
    SELECT {_key('merchant_id')} AS merchant__sk, merchant_id, merchant_name, merchant_segment, merchant_tier
    FROM parcels
    QUALIFY row_number() OVER (
        PARTITION BY merchant_id ORDER BY promised_delivery_ts DESC NULLS LAST, parcel_id DESC) = 1
),
fact AS (
    SELECT {_key('event_id')} AS scan__sk, {_key('parcel_id')} AS parcel__fk, {_key('location_gln')} AS location__fk,
           {_key('biz_step', 'disposition')} AS biz_step__fk, {_key('event_date')} AS date__fk,
           event_id, parcel_id, event_ts, event_date, record_ts, read_point,
           {_hours('event_ts', 'record_ts')} AS capture_lag_hours,
           location_gln
    FROM stg
    WHERE event_date >= {FLOOR}
),
ms_scans AS (
    SELECT f.parcel_id, f.event_id, f.event_ts, s.biz_step, s.disposition, s.step_category, s.step_sequence,
           s.is_terminal,
           l.is_hub, l.location_gln
    FROM fact AS f
    JOIN dim_biz_step AS s ON f.biz_step__fk = s.biz_step__sk
    JOIN dim_location AS l ON f.location__fk = l.location__sk
    WHERE f.event_date >= {FLOOR}
),
milestones AS (
    SELECT parcel_id,
        min(event_ts) FILTER (WHERE biz_step = 'commissioning') AS label_created_ts,
        min(event_ts) FILTER (WHERE biz_step = 'receiving') AS collected_ts,
        min(event_ts) FILTER (WHERE biz_step = 'arriving' AND is_hub) AS hub_arrival_ts,
        min(event_ts) FILTER (WHERE biz_step = 'departing' AND is_hub) AS hub_departure_ts,
        min(event_ts) FILTER (WHERE biz_step = 'shipping') AS out_for_delivery_ts,
        min(event_ts) FILTER (WHERE biz_step = 'delivering') AS delivered_ts,
        min(event_ts) FILTER (WHERE disposition = 'returned') AS returned_ts,
        count(*) FILTER (WHERE biz_step = 'shipping') AS delivery_attempts,
        count(*) FILTER (WHERE step_category = 'exception') AS exception_events,
        count(*) AS scan_count,
        max(event_ts) AS last_scan_ts,
        arg_min(location_gln, (event_ts, location_gln)) FILTER (WHERE biz_step = 'arriving' AND is_hub) AS hub_gln
    FROM ms_scans
    GROUP BY parcel_id
),
journey AS (
    SELECT p.parcel__sk AS journey__sk, p.parcel__sk AS parcel__fk, p.merchant__fk, p.origin_location__fk,
        p.destination_location__fk,
        CASE WHEN m.delivered_ts IS NOT NULL THEN {_key(_utc_date('m.delivered_ts'))} END AS delivered_date__fk,
        p.parcel_id, p.service_level, p.weight_band,
        m.label_created_ts, m.collected_ts, m.hub_arrival_ts, m.hub_departure_ts, m.out_for_delivery_ts,
        m.delivered_ts, m.returned_ts, p.promised_delivery_ts, m.last_scan_ts,
        {_utc_date('m.delivered_ts')} AS delivered_date,
        {_hours('m.collected_ts', 'm.delivered_ts')} AS total_transit_hours,
        {_hours('m.hub_arrival_ts', 'm.hub_departure_ts')} AS hub_dwell_hours,
        {_hours('m.collected_ts', 'm.hub_arrival_ts')} AS first_mile_hours,
        {_hours('m.out_for_delivery_ts', 'm.delivered_ts')} AS last_mile_hours,
        p.weight_kg, m.delivery_attempts, m.exception_events, m.scan_count,
        m.delivered_ts IS NOT NULL AS is_delivered,
        m.returned_ts IS NOT NULL AS is_returned,
        coalesce(m.delivered_ts <= p.promised_delivery_ts, false) AS is_on_time,
        (m.delivered_ts IS NOT NULL AND m.delivery_attempts = 1) AS is_first_attempt_success,
        m.exception_events >= 1 AS has_exception,
        m.hub_gln
    FROM dim_parcel AS p
    JOIN milestones AS m USING (parcel_id)
),
mart AS (
    SELECT
        {_key('j.delivered_date', 'j.destination_location__fk', 'j.service_level')} AS service_performance__sk,
        {_key('j.delivered_date')} AS delivered_date__fk,
        j.destination_location__fk, j.delivered_date,
        any_value(l.location_name) AS destination_location_name,
        any_value(l.country) AS destination_country,
        j.service_level,
        count(*) AS parcels_delivered,
        count(*) FILTER (WHERE j.is_on_time) AS parcels_on_time,
        count(*) FILTER (WHERE j.is_first_attempt_success) AS parcels_first_attempt,
        count(*) FILTER (WHERE j.has_exception) AS parcels_with_exception,
        CAST(sum(j.delivery_attempts) AS BIGINT) AS delivery_attempts,
        count(*) FILTER (WHERE j.is_on_time) / count(*) AS on_time_rate,
        count(*) FILTER (WHERE j.is_first_attempt_success) / count(*) AS first_attempt_rate,
        count(*) FILTER (WHERE j.has_exception) / count(*) AS exception_rate,
        avg(j.total_transit_hours) AS avg_transit_hours,
        avg(j.hub_dwell_hours) AS avg_hub_dwell_hours,
        avg(j.last_mile_hours) AS avg_last_mile_hours
    FROM journey AS j
    JOIN dim_location AS l ON j.destination_location__fk = l.location__sk
    WHERE j.is_delivered
    GROUP BY j.delivered_date, j.destination_location__fk, j.service_level
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_ALL = _with(CLASSIFIED_CTE, QUARANTINE_CTE, MASTER_CTE, MODEL_CTE)

FLATTEN_SCAN_RECORDS_SQL = _with(CLASSIFIED_CTE) + """
SELECT feed_offset, event_id, parcel_id, event_time, record_time, biz_step, disposition, location_gln,
       read_point, landed_at
FROM flat"""

CLASSIFY_CONTRACT_VIOLATIONS_SQL = _with(CLASSIFIED_CTE) + """
SELECT feed_offset, event_id, landed_at AS fetched_at, violation FROM classified"""

INGEST_SCAN_FEED_SQL = _with(CLASSIFIED_CTE) + """
SELECT * FROM raw"""

STAGE_SCAN_EVENTS_SQL = _ALL + " SELECT * FROM stg"
STAGE_PARCELS_SQL = _ALL + " SELECT * FROM parcels"
STAGE_LOCATIONS_SQL = _ALL + " SELECT * FROM locations"
LOAD_STEP_VOCABULARY_SQL = _ALL + " SELECT * FROM steps"
DIM_LOCATION_SQL = _ALL + " SELECT * FROM dim_location"
DIM_BIZ_STEP_SQL = _ALL + " SELECT * FROM dim_biz_step"
DIM_PARCEL_SQL = _ALL + " SELECT * FROM dim_parcel"
DIM_MERCHANT_SQL = _ALL + " SELECT * FROM dim_merchant"
FCT_PARCEL_SCAN_SQL = _ALL + " SELECT * EXCLUDE (location_gln) FROM fact"
PARCEL_MILESTONES_SQL = _ALL + " SELECT * EXCLUDE (hub_gln) FROM milestones"
FCT_PARCEL_JOURNEY_SQL = _ALL + " SELECT * EXCLUDE (hub_gln) FROM journey"
SERVICE_PERFORMANCE_DAILY_SQL = _ALL + " SELECT * FROM mart"

LOAD_PARCEL_MASTER_SQL = """
SELECT parcel_id, merchant_id, merchant_name, merchant_segment, merchant_tier, service_level,
       CAST(weight_kg AS DOUBLE) AS weight_kg, origin_gln, destination_gln,
       TRY_CAST(promised_delivery_at AS TIMESTAMPTZ) AS promised_delivery_at, snapshot_at AS landed_at
FROM parcel_feed
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY snapshot_at DESC) = 1"""

LOAD_LOCATION_MASTER_SQL = """
SELECT gln, name, location_type, city, country, snapshot_at AS landed_at
FROM location_feed
QUALIFY row_number() OVER (PARTITION BY gln ORDER BY snapshot_at DESC) = 1"""

DELIVERY_KPIS_SQL = _ALL + """
SELECT count(*) AS parcels,
       avg(CAST(is_on_time AS DOUBLE)) AS on_time_rate,
       avg(CAST(is_first_attempt_success AS DOUBLE)) AS first_attempt_rate,
       avg(CAST(has_exception AS DOUBLE)) AS exception_rate,
       median(hub_dwell_hours) AS median_hub_dwell_hours
FROM journey WHERE is_delivered"""

ON_TIME_BY_SERVICE_SQL = _ALL + """
SELECT service_level, avg(CAST(is_on_time AS DOUBLE)) AS on_time_rate
FROM journey WHERE is_delivered GROUP BY service_level ORDER BY service_level"""

DAILY_ON_TIME_TREND_SQL = _ALL + """
SELECT delivered_date, CAST(sum(parcels_delivered) AS BIGINT) AS parcels_delivered,
       CAST(sum(parcels_on_time) AS BIGINT) AS parcels_on_time,
       sum(parcels_on_time) / sum(parcels_delivered) AS on_time_rate
FROM mart GROUP BY delivered_date HAVING sum(parcels_delivered) >= 20 ORDER BY delivered_date"""

HUB_DWELL_EFFECT_SQL = _ALL + """
SELECT hub_dwell_hours > 8 AS long_dwell, count(*) AS parcels, avg(CAST(is_on_time AS DOUBLE)) AS on_time_rate
FROM journey
WHERE is_delivered AND service_level = 'express' AND hub_dwell_hours IS NOT NULL
GROUP BY 1 ORDER BY 1"""

LANE_PERFORMANCE_SQL = _ALL + """
SELECT p.origin_gln, p.destination_gln, count(*) AS parcels_delivered,
       count(*) FILTER (WHERE j.is_on_time) AS parcels_on_time,
       count(*) FILTER (WHERE j.is_on_time) / count(*) AS on_time_rate,
       avg(j.total_transit_hours) AS avg_transit_hours
FROM journey AS j JOIN dim_parcel AS p USING (parcel_id)
WHERE j.is_delivered
GROUP BY p.origin_gln, p.destination_gln"""

HUB_DWELL_BY_HUB_SQL = _ALL + """
SELECT j.hub_gln, any_value(l.location_name) AS hub_name, count(*) AS parcels,
       avg(j.hub_dwell_hours) AS avg_hub_dwell_hours, max(j.hub_dwell_hours) AS max_hub_dwell_hours,
       count(*) FILTER (WHERE j.hub_dwell_hours > 8) / count(*) AS long_dwell_share
FROM journey AS j LEFT JOIN dim_location AS l ON l.location_gln = j.hub_gln
WHERE j.hub_dwell_hours IS NOT NULL
GROUP BY j.hub_gln"""

CAPTURE_LAG_BY_LOCATION_SQL = _ALL + """
SELECT location_gln, event_date, count(*) AS scans, avg(capture_lag_hours) AS avg_capture_lag_hours,
       max(capture_lag_hours) AS max_capture_lag_hours,
       count(*) FILTER (WHERE capture_lag_hours > 6) AS scans_over_6h
FROM fact GROUP BY location_gln, event_date"""

LATE_ARRIVAL_PROFILE_SQL = _ALL + f"""
SELECT {_utc_date('event_time')} AS event_date,
       CASE WHEN epoch_us(landed_at) - epoch_us(event_time) < 3600000000 THEN 'under_1h'
            WHEN epoch_us(landed_at) - epoch_us(event_time) < 86400000000 THEN '1h_to_24h'
            WHEN epoch_us(landed_at) - epoch_us(event_time) < 604800000000 THEN '1d_to_7d'
            ELSE 'over_7d' END AS band,
       count(*) AS scans
FROM raw GROUP BY 1, 2"""

LOCATION_DAILY_THROUGHPUT_SQL = _ALL + f"""
SELECT location_gln, event_date, biz_step, count(*) AS scans, count(DISTINCT parcel_id) AS parcels
FROM stg WHERE event_date >= {FLOOR} GROUP BY 1, 2, 3"""

OPEN_PARCEL_BACKLOG_SQL = _ALL + f"""
, last_scan AS (
    SELECT s.parcel_id, s.location_gln, s.biz_step, s.event_ts
    FROM stg AS s
    JOIN journey AS j USING (parcel_id)
    WHERE NOT j.is_delivered AND NOT j.is_returned AND s.event_date >= {FLOOR}
    QUALIFY row_number() OVER (PARTITION BY s.parcel_id ORDER BY s.event_ts DESC, s.event_id DESC) = 1
)
SELECT location_gln, biz_step, count(*) AS parcels, min(event_ts) AS oldest_last_scan_ts
FROM last_scan GROUP BY 1, 2"""

PARCEL_STATUS_LOOKUP_SQL = _ALL + f"""
SELECT
    j.parcel_id,
    CASE WHEN j.is_returned THEN 'returned' WHEN j.is_delivered THEN 'delivered' ELSE 'open' END AS status,
    j.promised_delivery_ts,
    s.event_ts AS last_scan_ts,
    s.biz_step AS last_step,
    v.step_label AS last_step_label,
    s.location_gln AS last_location_gln,
    l.location_name AS last_location_name
FROM journey j
LEFT JOIN (
    SELECT * FROM stg WHERE event_date >= {FLOOR}
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY event_ts DESC, event_id DESC) = 1
) s ON s.parcel_id = j.parcel_id
LEFT JOIN steps v ON v.biz_step = s.biz_step AND v.disposition = s.disposition
LEFT JOIN dim_location l ON l.location_gln = s.location_gln
"""

DEPOT_DAILY_WORKLOAD_SQL = _ALL + f"""
SELECT
    p.destination_gln,
    s.event_date,
    any_value(l.location_name) AS depot_name,
    count(*) AS scans,
    count(DISTINCT CASE WHEN s.biz_step = 'shipping' THEN s.parcel_id END) AS parcels_out_for_delivery,
    count(CASE WHEN s.biz_step = 'holding' AND s.disposition = 'non_sellable_other' THEN 1 END) AS failed_attempts
FROM stg s
JOIN dim_parcel p ON p.parcel_id = s.parcel_id AND p.destination_gln = s.location_gln
LEFT JOIN dim_location l ON l.location_gln = p.destination_gln
WHERE s.event_date >= {FLOOR}
GROUP BY p.destination_gln, s.event_date
"""

MERCHANT_ATTRIBUTE_VERSIONS_SQL = """
SELECT merchant_id, merchant_segment, merchant_tier, min(snapshot_at) AS first_seen,
       max(snapshot_at) AS last_seen, count(*) AS records
FROM parcel_feed GROUP BY 1, 2, 3"""

DELIVERY_ATTEMPT_DISTRIBUTION_SQL = _ALL + """
SELECT service_level, delivery_attempts, count(*) AS journeys,
       count(*) FILTER (WHERE is_delivered) AS delivered, count(*) FILTER (WHERE is_returned) AS returned
FROM journey GROUP BY 1, 2"""

SERVICE_METRICS_BY_MERCHANT_SQL = _ALL + """
SELECT j.merchant__fk, any_value(m.merchant_id) AS merchant_id, any_value(m.merchant_name) AS merchant_name,
       count(DISTINCT j.journey__sk) AS journeys,
       count(DISTINCT j.journey__sk) FILTER (WHERE j.is_delivered) AS parcels_delivered,
       count(DISTINCT j.journey__sk) FILTER (WHERE j.is_on_time) AS parcels_on_time,
       count(DISTINCT j.journey__sk) FILTER (WHERE j.is_first_attempt_success) AS parcels_first_attempt,
       count(DISTINCT j.journey__sk) FILTER (WHERE j.is_on_time)
         / nullif(count(DISTINCT j.journey__sk) FILTER (WHERE j.is_delivered), 0) AS on_time_rate,
       count(DISTINCT j.journey__sk) FILTER (WHERE j.is_first_attempt_success)
         / nullif(count(DISTINCT j.journey__sk) FILTER (WHERE j.is_delivered), 0) AS first_attempt_rate,
       avg(j.hub_dwell_hours) AS avg_hub_dwell_hours
FROM journey AS j LEFT JOIN dim_merchant AS m ON m.merchant__sk = j.merchant__fk
GROUP BY j.merchant__fk"""

_PERIOD_MEASURES = """
       count(DISTINCT journey__sk) AS journeys,
       count(DISTINCT journey__sk) FILTER (WHERE is_delivered) AS parcels_delivered,
       count(DISTINCT journey__sk) FILTER (WHERE is_on_time) AS parcels_on_time,
       count(DISTINCT journey__sk) FILTER (WHERE is_first_attempt_success) AS parcels_first_attempt,
       count(DISTINCT journey__sk) FILTER (WHERE is_on_time)
         / nullif(count(DISTINCT journey__sk) FILTER (WHERE is_delivered), 0) AS on_time_rate,
       count(DISTINCT journey__sk) FILTER (WHERE is_first_attempt_success)
         / nullif(count(DISTINCT journey__sk) FILTER (WHERE is_delivered), 0) AS first_attempt_rate,
       avg(hub_dwell_hours) AS avg_hub_dwell_hours"""

SERVICE_METRICS_BY_PERIOD_SQL = _ALL + f"""
SELECT 'day' AS grain, delivered_date AS period_start, {_PERIOD_MEASURES} FROM journey GROUP BY 2
UNION ALL
SELECT 'week', CAST(date_trunc('week', delivered_date) AS DATE), {_PERIOD_MEASURES} FROM journey GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', delivered_date) AS DATE), {_PERIOD_MEASURES} FROM journey GROUP BY 2
UNION ALL
SELECT 'quarter', CAST(date_trunc('quarter', delivered_date) AS DATE), {_PERIOD_MEASURES} FROM journey GROUP BY 2
UNION ALL
SELECT 'year', CAST(date_trunc('year', delivered_date) AS DATE), {_PERIOD_MEASURES} FROM journey GROUP BY 2"""

PROMISE_CHANGE_IMPACT_SQL = _ALL + """
, first_promise AS (
    SELECT parcel_id, TRY_CAST(promised_delivery_at AS TIMESTAMPTZ) AS first_promised_ts
    FROM parcel_feed
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY snapshot_at,
        TRY_CAST(promised_delivery_at AS TIMESTAMPTZ)) = 1
)
SELECT j.parcel_id, f.first_promised_ts, j.promised_delivery_ts AS current_promised_ts, j.delivered_ts,
       coalesce(j.delivered_ts <= f.first_promised_ts, false) AS on_time_first, j.is_on_time AS on_time_current
FROM journey AS j JOIN first_promise AS f USING (parcel_id)
WHERE j.is_delivered AND coalesce(j.delivered_ts <= f.first_promised_ts, false) <> j.is_on_time"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT event_id AS value, count(*) AS occurrences FROM scan_feed
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

CHECK_MILESTONE_ORDER_SQL = _ALL + """
SELECT parcel_id, collected_ts, hub_arrival_ts, hub_departure_ts, out_for_delivery_ts, delivered_ts
FROM journey
WHERE coalesce(delivered_ts < collected_ts, false) OR coalesce(delivered_ts < out_for_delivery_ts, false)
   OR coalesce(hub_departure_ts < hub_arrival_ts, false)
   OR (delivered_ts IS NOT NULL AND (collected_ts IS NULL OR out_for_delivery_ts IS NULL))"""

CHECK_LOST_PARCELS_SQL = _ALL + """
SELECT parcel_id, last_scan_ts FROM journey
WHERE NOT is_delivered AND NOT is_returned
  AND last_scan_ts < (SELECT max(last_scan_ts) FROM journey) - INTERVAL 14 DAYS"""

CHECK_RATE_BOUNDS_SQL = _ALL + """
SELECT service_performance__sk, parcels_delivered, parcels_on_time, parcels_first_attempt, delivery_attempts,
       on_time_rate, first_attempt_rate, exception_rate
FROM mart
WHERE on_time_rate NOT BETWEEN 0 AND 1 OR first_attempt_rate NOT BETWEEN 0 AND 1
   OR exception_rate NOT BETWEEN 0 AND 1 OR parcels_on_time > parcels_delivered
   OR parcels_first_attempt > parcels_delivered OR delivery_attempts < parcels_delivered"""

CHECK_IDENTIFIER_LEAK_SQL = _ALL + """
SELECT event_id, parcel_id, 'event_id_contains_parcel_id' AS reason FROM fact WHERE contains(event_id, parcel_id)
UNION ALL
SELECT event_id, parcel_id, 'unsalted_parcel_key' FROM fact WHERE parcel__fk = md5(parcel_id)"""

CHECK_JOURNEY_SCAN_COUNTS_SQL = _ALL + f"""
, fc AS (SELECT parcel_id, count(*) AS fact_scans FROM fact WHERE event_date >= {FLOOR} GROUP BY parcel_id)
SELECT j.parcel_id, coalesce(fc.fact_scans, 0) AS fact_scans, j.scan_count AS journey_scans
FROM journey AS j LEFT JOIN fc USING (parcel_id)
WHERE coalesce(fc.fact_scans, 0) <> j.scan_count"""

CHECK_SCANNED_HAVE_JOURNEYS_SQL = _ALL + """
SELECT DISTINCT p.parcel_id FROM parcels AS p
WHERE EXISTS (SELECT 1 FROM fact AS f WHERE f.parcel_id = p.parcel_id)
  AND NOT EXISTS (SELECT 1 FROM journey AS j WHERE j.parcel_id = p.parcel_id)"""

CHECK_RAW_COVERS_HISTORY_SQL = _ALL + f"""
, last AS (SELECT max(event_date) AS last_published_day FROM fact),
days AS (
    SELECT {_utc_date('r.event_time')} AS d FROM raw AS r, last
    WHERE {_utc_date('r.event_time')} >= {FLOOR} AND {_utc_date('r.event_time')} <= last.last_published_day
)
SELECT (SELECT count(*) FROM days) AS event_count, (SELECT count(DISTINCT d) FROM days) AS covered_days,
       last.last_published_day
FROM last
WHERE (SELECT count(*) FROM days) = 0 OR last.last_published_day IS NULL
   OR (SELECT count(DISTINCT d) FROM days) < date_diff('day', {FLOOR}, last.last_published_day) + 1"""

GATE_ON_FRESHNESS_SQL = _ALL + """
, newest AS (SELECT max(record_time) AS newest_record_ts FROM raw)
SELECT newest_record_ts,
       (epoch(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(newest_record_ts) // 1000000) / 3600.0 AS age_hours,
       CASE WHEN newest_record_ts IS NULL THEN 'error'
            WHEN (epoch(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(newest_record_ts) // 1000000) / 3600.0 <= 6 THEN 'pass'
            WHEN (epoch(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(newest_record_ts) // 1000000) / 3600.0 <= 24 THEN 'warn'
            ELSE 'error' END AS status
FROM newest"""

MASK_JOURNEY_FOR_ANALYSTS_SQL = _ALL + " SELECT * EXCLUDE (hub_gln) REPLACE (CAST(NULL AS VARCHAR) AS parcel_id) FROM journey"

BUILD_WAREHOUSE_SQL = SERVICE_PERFORMANCE_DAILY_SQL

BUILD_QUARANTINE_ROWS_SQL = _with(CLASSIFIED_CTE, QUARANTINE_CTE) + " SELECT * FROM quarantine"

STAGE_QUARANTINE_SQL = _with(CLASSIFIED_CTE, QUARANTINE_CTE) + """
SELECT quarantine_key, event_id, event_time AS event_ts, violation, payload FROM quarantine"""

QUARANTINE_SHARE_SQL = _ALL + """
SELECT (SELECT count(*) FROM fact) AS modelled_scans, (SELECT count(*) FROM quarantine) AS quarantined,
       (SELECT count(*) FROM quarantine) / nullif((SELECT count(*) FROM fact) + (SELECT count(*) FROM quarantine), 0)
         AS quarantine_share"""

QUARANTINE_VIOLATION_SUMMARY_SQL = _with(CLASSIFIED_CTE, QUARANTINE_CTE) + f"""
SELECT {_utc_date('landed_at')} AS landed_date, violation, count(*) AS rows FROM quarantine GROUP BY 1, 2"""

CHECK_QUARANTINE_RATE_SQL = _with(CLASSIFIED_CTE, QUARANTINE_CTE) + """
, landed AS (
    SELECT date_trunc('hour', timezone('UTC', landed_at)) AS load_hour, 0 AS q FROM raw
    UNION ALL
    SELECT date_trunc('hour', timezone('UTC', landed_at)), 1 FROM quarantine
),
per_load AS (SELECT load_hour, count(*) AS rows_landed, sum(q) AS rows_quarantined FROM landed GROUP BY load_hour)
SELECT rows_landed, CAST(rows_quarantined AS BIGINT) AS rows_quarantined FROM per_load
WHERE load_hour = (SELECT max(load_hour) FROM per_load) AND rows_quarantined > 0.01 * rows_landed"""

_STG_QUARANTINE = "(SELECT quarantine_key, event_id, event_time AS event_ts, violation, payload FROM quarantine)"


def _not_null_rows(model: str, source: str, cols: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {source}"
        for c in cols
    )


CHECK_REQUIRED_NOT_NULL_SQL = _ALL + " SELECT * FROM (" + " UNION ALL ".join(
    [
        _not_null_rows("stg_scan_events", "stg", ("parcel_id", "event_ts", "record_ts", "biz_step", "disposition", "location_gln")),
        _not_null_rows("stg_parcels", "parcels", ("merchant_id", "service_level", "promised_delivery_ts")),
        _not_null_rows("stg_quarantine", _STG_QUARANTINE, ("violation",)),
        _not_null_rows("fct_parcel_scan", "fact", ("parcel__fk", "location__fk", "biz_step__fk", "date__fk", "event_ts", "record_ts")),
        _not_null_rows("fct_parcel_journey", "journey", ("parcel__fk", "delivery_attempts", "is_on_time", "is_first_attempt_success")),
        _not_null_rows("service_performance_daily", "mart", ("destination_location__fk", "delivered_date", "service_level", "parcels_delivered")),
    ]
) + ") WHERE null_rows > 0"


def _accepted(model: str, source: str, col: str, values: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (
        f"SELECT '{model}' AS model, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, count(*) AS rows "
        f"FROM {source} WHERE {col} IS NOT NULL AND {col} NOT IN ({listed}) GROUP BY {col}"
    )


_VIOLATION_NAMES = tuple(
    f"missing_{f}" for f in ("feed_offset", "event_id", "parcel_id", "event_time", "record_time", "biz_step", "disposition", "location_gln")
)

CHECK_ACCEPTED_VALUES_SQL = _ALL + " " + " UNION ALL ".join(
    [
        _accepted("stg_scan_events", "stg", "biz_step", ("commissioning", "receiving", "departing", "arriving", "shipping", "holding", "delivering")),
        _accepted("stg_parcels", "parcels", "service_level", ("express", "standard", "economy")),
        _accepted("service_performance_daily", "mart", "service_level", ("express", "standard", "economy")),
        _accepted("stg_locations", "locations", "location_type", ("depot", "hub")),
        _accepted("stg_quarantine", _STG_QUARANTINE, "violation", _VIOLATION_NAMES),
        _accepted("dim_biz_step", "dim_biz_step", "step_category", ("origin", "linehaul", "delivery", "exception")),
        _accepted("dim_merchant", "dim_merchant", "merchant_tier", ("enterprise", "mid_market", "small_business")),
    ]
)


def _orphans(model: str, source: str, col: str, parent: str, key: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{col}' AS column_name, CAST(c.{col} AS VARCHAR) AS value, count(*) AS rows "
        f"FROM {source} AS c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} AS p WHERE p.{key} = c.{col}) GROUP BY c.{col}"
    )


DIM_DATE_CTE = f"""
dim_date AS (
    SELECT {_key('d')} AS date__sk, d AS date_day,
           CAST(year(d) AS BIGINT) AS calendar_year, CAST(quarter(d) AS BIGINT) AS calendar_quarter,
           CAST(month(d) AS BIGINT) AS calendar_month, CAST(weekofyear(d) AS BIGINT) AS calendar_week,
           CAST(isodow(d) - 1 AS BIGINT) AS day_of_week, isodow(d) >= 6 AS is_weekend
    FROM (SELECT CAST(generate_series AS DATE) AS d
          FROM generate_series(DATE '2026-06-01', DATE '2027-09-01' - INTERVAL 1 DAY, INTERVAL 1 DAY))
)"""

DIM_DATE_SQL = _with(DIM_DATE_CTE) + " SELECT * FROM dim_date"

CHECK_RELATIONSHIPS_SQL = _with(CLASSIFIED_CTE, QUARANTINE_CTE, MASTER_CTE, MODEL_CTE, DIM_DATE_CTE) + " " + " UNION ALL ".join(
    [
        _orphans("stg_scan_events", "stg", "location_gln", "locations", "location_gln"),
        _orphans("dim_parcel", "dim_parcel", "merchant__fk", "dim_merchant", "merchant__sk"),
        _orphans("dim_parcel", "dim_parcel", "destination_location__fk", "dim_location", "location__sk"),
        _orphans("fct_parcel_scan", "fact", "location__fk", "dim_location", "location__sk"),
        _orphans("service_performance_daily", "mart", "destination_location__fk", "dim_location", "location__sk"),
        _orphans("fct_parcel_scan", "fact", "parcel__fk", "dim_parcel", "parcel__sk"),
        _orphans("fct_parcel_journey", "journey", "parcel__fk", "dim_parcel", "parcel__sk"),
        _orphans("fct_parcel_scan", "fact", "biz_step__fk", "dim_biz_step", "biz_step__sk"),
        _orphans("fct_parcel_scan", "fact", "date__fk", "dim_date", "date__sk"),
        _orphans("fct_parcel_journey", "journey", "delivered_date__fk", "dim_date", "date__sk"),
    ]
)

READ_FEED_AFTER_CURSOR_SQL = """
SELECT *, (SELECT coalesce(max(feed_offset), 0) FROM scan_feed) AS next_cursor FROM scan_feed"""


# Query name -> reference statement, for every job that has one.
STEP_TRANSITION_TIMES_SQL = _ALL + f"""
SELECT from_step, from_disposition, biz_step AS to_step, disposition AS to_disposition, count(*) AS transitions,
       count(DISTINCT parcel_id) AS parcels, avg(hours) AS avg_hours, median(hours) AS median_hours
FROM (SELECT *, lag(biz_step) OVER w AS from_step, lag(disposition) OVER w AS from_disposition,
             {_hours('lag(event_ts) OVER w', 'event_ts')} AS hours, row_number() OVER w AS place
      FROM ms_scans WINDOW w AS (PARTITION BY parcel_id ORDER BY event_ts, step_sequence, event_id))
WHERE place > 1
GROUP BY ALL"""

# Raw rows that landed 90 days before 2026-09-30 or earlier are in the archive.
REBUILD_FROM_ARCHIVE_SQL = _ALL + f"""
SELECT f.event_date, count(*) AS scans, count(*) FILTER (WHERE {_utc_date('r.landed_at')} < DATE '2026-07-02') AS archived_scans
FROM fact AS f JOIN raw AS r USING (event_id) GROUP BY f.event_date"""

HUB_HOURLY_LOAD_SQL = _ALL + """,
placed AS (
    SELECT *, lead(event_ts) OVER (PARTITION BY parcel_id ORDER BY event_ts, step_sequence, event_id) AS next_ts FROM ms_scans
),
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(event_ts)), max(event_ts), INTERVAL 1 HOUR)) AS hour_ts FROM ms_scans
)
SELECT p.location_gln AS hub_gln, h.hour_ts, l.location_name AS hub_name, count(*) AS parcels_waiting,
       count(*) FILTER (WHERE h.hour_ts > p.event_ts + INTERVAL 8 HOUR) AS waiting_over_8h
FROM hours AS h
JOIN placed AS p ON p.event_ts <= h.hour_ts AND coalesce(p.next_ts > h.hour_ts, true)
    AND h.hour_ts <= p.event_ts + INTERVAL 336 HOUR
JOIN dim_location AS l ON l.location_gln = p.location_gln
WHERE p.is_hub AND p.biz_step <> 'departing' AND NOT coalesce(p.is_terminal, false)
GROUP BY ALL"""

OVERSTATED_DELIVERY_ATTEMPTS_SQL = _ALL + """,
physical AS (SELECT DISTINCT parcel_id, biz_step, disposition, step_category, location_gln, event_ts FROM ms_scans),
once AS (
    SELECT parcel_id, count(*) FILTER (WHERE biz_step = 'shipping') AS true_attempts,
           count(*) FILTER (WHERE step_category = 'exception') AS true_exceptions
    FROM physical GROUP BY parcel_id
)
SELECT j.parcel_id, j.delivery_attempts, o.true_attempts, j.exception_events, o.true_exceptions,
       j.is_first_attempt_success, j.is_delivered AND o.true_attempts = 1 AS true_first_attempt_success
FROM journey AS j JOIN once AS o USING (parcel_id)
WHERE o.true_attempts < j.delivery_attempts OR o.true_exceptions < j.exception_events"""

_PUBLISHED = "TIMESTAMPTZ '2026-08-01 00:00:00+00'"

SCORECARD_RESTATEMENTS_SQL = _ALL + f""",
published AS (
    WITH scan_feed AS (SELECT * FROM main.scan_feed WHERE fetched_at < {_PUBLISHED}),
    parcel_feed AS (SELECT * FROM main.parcel_feed WHERE snapshot_at < {_PUBLISHED}),
    location_feed AS (SELECT * FROM main.location_feed WHERE snapshot_at < {_PUBLISHED}),
    {_ALL.removeprefix("WITH ")}
    SELECT * FROM mart
),
versions AS (
    SELECT delivered_date, destination_location__fk, service_level, parcels_delivered, parcels_on_time, 0 AS delivered, 0 AS on_time
    FROM published
    UNION ALL
    SELECT delivered_date, destination_location__fk, service_level, 0, 0, parcels_delivered, parcels_on_time FROM mart
)
SELECT delivered_date, destination_location__fk, service_level, any_value(location_name) AS destination_location_name,
       sum(parcels_delivered) AS parcels_delivered_before, sum(delivered) AS parcels_delivered_after,
       sum(parcels_on_time) AS parcels_on_time_before, sum(on_time) AS parcels_on_time_after
FROM versions LEFT JOIN dim_location ON location__sk = destination_location__fk
WHERE delivered_date < DATE '2026-08-01'
GROUP BY ALL
HAVING sum(parcels_delivered) != sum(delivered) OR sum(parcels_on_time) != sum(on_time)"""

LATE_DELIVERY_FEATURES_SQL = _ALL + f""",
first_record AS (
    SELECT parcel_id, service_level, weight_kg, destination_gln, TRY_CAST(promised_delivery_at AS TIMESTAMPTZ) AS promise
    FROM parcel_feed QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY snapshot_at) = 1
),
known AS (
    SELECT c.* FROM classified c JOIN first_record r USING (parcel_id)
    WHERE violation IS NULL AND landed_at < promise - INTERVAL 24 HOURS
    QUALIFY row_number() OVER (PARTITION BY parcel_id, event_id ORDER BY feed_offset DESC, landed_at DESC, record_ts DESC) = 1
),
summed AS (
    SELECT parcel_id, count(*) AS known_scans, count(*) FILTER (WHERE biz_step = 'shipping') AS attempts,
           arg_max(biz_step, (event_ts, event_id)) AS last_step, arg_max(location_gln, (event_ts, event_id)) AS last_location_gln,
           max(event_ts) AS last_ts, bool_or(biz_step = 'delivering' OR disposition = 'returned') AS closed
    FROM known GROUP BY parcel_id
)
SELECT parcel__fk, promise - INTERVAL 24 HOURS AS cutoff_ts, r.service_level, r.weight_kg,
       coalesce(known_scans, 0) AS known_scans, coalesce(attempts, 0) AS attempts, last_step, last_location_gln,
       {_hours('last_ts', 'promise - INTERVAL 24 HOURS')} AS hours_since_last_scan,
       coalesce(last_location_gln = r.destination_gln, false) AS at_destination,
       NOT coalesce(delivered_ts <= promise, false) AS is_late
FROM journey JOIN first_record r USING (parcel_id) LEFT JOIN summed USING (parcel_id)
WHERE closed IS NOT TRUE"""

REPLAY_QUARANTINE_SQL = _with(CLASSIFIED_CTE, QUARANTINE_CTE) + """,
corrected AS (
    SELECT quarantine_key, violation, q.event_id, q.feed_offset,
           -- Reasons after the missing record time; it hides them in the stored reason.
           CASE WHEN violation != 'missing_record_time' THEN violation
                WHEN coalesce(regexp_extract(payload->>'biz_step', '[^:]*$'), '') = '' THEN 'missing_biz_step'
                WHEN coalesce(regexp_extract(payload->>'disposition', '[^:]*$'), '') = '' THEN 'missing_disposition'
                WHEN coalesce(regexp_extract(payload->'biz_location'->>'id', '[^:]*$'), '') = '' THEN 'missing_location_gln'
           END AS new_violation
    FROM quarantine q
)
SELECT quarantine_key, violation, new_violation,
       CASE WHEN new_violation IS NOT NULL THEN 'rejected' WHEN raw.feed_offset >= c.feed_offset THEN 'superseded'
            ELSE 'loaded' END AS outcome
FROM corrected c LEFT JOIN raw USING (event_id)"""

STREAM_PROMISE_ALERTS_SQL = f"""
WITH {CLASSIFIED_CTE}, {MASTER_CTE},
due AS (
    SELECT parcel_id, promised_delivery_ts AS promise FROM parcels
    WHERE promised_delivery_ts < (SELECT max(fetched_at) FROM scan_feed)
),
records AS (
    SELECT d.parcel_id, d.promise, c.*, biz_step = 'delivering' OR disposition = 'returned' AS closing
    FROM due d JOIN (SELECT * RENAME (parcel_id AS scanned) FROM classified WHERE violation IS NULL) c
        ON c.scanned = d.parcel_id
),
newest AS (
    SELECT parcel_id, biz_step, location_gln FROM records WHERE landed_at <= promise
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY event_ts DESC, event_id DESC, feed_offset DESC) = 1
),
outcome AS (
    SELECT parcel_id, min(landed_at) FILTER (closing) AS resolved_at,
           coalesce(bool_or(biz_step = 'delivering' AND event_ts <= promise), false) AS false_alarm
    FROM records GROUP BY parcel_id
)
SELECT d.parcel_id, d.promise, n.biz_step, n.location_gln, o.resolved_at, coalesce(o.false_alarm, false)
FROM due d LEFT JOIN newest n USING (parcel_id) LEFT JOIN outcome o USING (parcel_id)
WHERE o.resolved_at IS NULL OR o.resolved_at > d.promise
"""


REFERENCE_SQL = {
    "rebuild_from_archive": REBUILD_FROM_ARCHIVE_SQL,
    "hub_hourly_load": HUB_HOURLY_LOAD_SQL,
    "overstated_delivery_attempts": OVERSTATED_DELIVERY_ATTEMPTS_SQL,
    "step_transition_times": STEP_TRANSITION_TIMES_SQL,
    "scorecard_restatements": SCORECARD_RESTATEMENTS_SQL,
    "late_delivery_features": LATE_DELIVERY_FEATURES_SQL,
    "replay_quarantine": REPLAY_QUARANTINE_SQL,
    "parcel_status_lookup": PARCEL_STATUS_LOOKUP_SQL,
    "depot_daily_workload": DEPOT_DAILY_WORKLOAD_SQL,
    "flatten_scan_records": FLATTEN_SCAN_RECORDS_SQL,
    "classify_contract_violations": CLASSIFY_CONTRACT_VIOLATIONS_SQL,
    "ingest_scan_feed": INGEST_SCAN_FEED_SQL,
    "load_parcel_master": LOAD_PARCEL_MASTER_SQL,
    "load_location_master": LOAD_LOCATION_MASTER_SQL,
    "load_step_vocabulary": LOAD_STEP_VOCABULARY_SQL,
    "stage_scan_events": STAGE_SCAN_EVENTS_SQL,
    "stage_parcels": STAGE_PARCELS_SQL,
    "stage_locations": STAGE_LOCATIONS_SQL,
    "dim_location": DIM_LOCATION_SQL,
    "dim_biz_step": DIM_BIZ_STEP_SQL,
    "dim_parcel": DIM_PARCEL_SQL,
    "dim_merchant": DIM_MERCHANT_SQL,
    "fct_parcel_scan": FCT_PARCEL_SCAN_SQL,
    "parcel_milestones": PARCEL_MILESTONES_SQL,
    "fct_parcel_journey": FCT_PARCEL_JOURNEY_SQL,
    "service_performance_daily": SERVICE_PERFORMANCE_DAILY_SQL,
    "build_warehouse": BUILD_WAREHOUSE_SQL,
    "delivery_kpis": DELIVERY_KPIS_SQL,
    "on_time_by_service": ON_TIME_BY_SERVICE_SQL,
    "daily_on_time_trend": DAILY_ON_TIME_TREND_SQL,
    "hub_dwell_effect": HUB_DWELL_EFFECT_SQL,
    "lane_performance": LANE_PERFORMANCE_SQL,
    "hub_dwell_by_hub": HUB_DWELL_BY_HUB_SQL,
    "capture_lag_by_location": CAPTURE_LAG_BY_LOCATION_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "location_daily_throughput": LOCATION_DAILY_THROUGHPUT_SQL,
    "open_parcel_backlog": OPEN_PARCEL_BACKLOG_SQL,
    "merchant_attribute_versions": MERCHANT_ATTRIBUTE_VERSIONS_SQL,
    "delivery_attempt_distribution": DELIVERY_ATTEMPT_DISTRIBUTION_SQL,
    "service_metrics_by_merchant": SERVICE_METRICS_BY_MERCHANT_SQL,
    "service_metrics_by_period": SERVICE_METRICS_BY_PERIOD_SQL,
    "promise_change_impact": PROMISE_CHANGE_IMPACT_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "check_milestone_order": CHECK_MILESTONE_ORDER_SQL,
    "check_lost_parcels": CHECK_LOST_PARCELS_SQL,
    "check_rate_bounds": CHECK_RATE_BOUNDS_SQL,
    "check_identifier_leak": CHECK_IDENTIFIER_LEAK_SQL,
    "check_journey_scan_counts": CHECK_JOURNEY_SCAN_COUNTS_SQL,
    "check_scanned_have_journeys": CHECK_SCANNED_HAVE_JOURNEYS_SQL,
    "check_raw_covers_history": CHECK_RAW_COVERS_HISTORY_SQL,
    "gate_on_freshness": GATE_ON_FRESHNESS_SQL,
    "mask_journey_for_analysts": MASK_JOURNEY_FOR_ANALYSTS_SQL,
    "build_quarantine_rows": BUILD_QUARANTINE_ROWS_SQL,
    "stage_quarantine": STAGE_QUARANTINE_SQL,
    "quarantine_share": QUARANTINE_SHARE_SQL,
    "quarantine_violation_summary": QUARANTINE_VIOLATION_SUMMARY_SQL,
    "check_quarantine_rate": CHECK_QUARANTINE_RATE_SQL,
    "check_required_not_null": CHECK_REQUIRED_NOT_NULL_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": CHECK_RELATIONSHIPS_SQL,
    "dim_date": DIM_DATE_SQL,
    "stream_promise_alerts": STREAM_PROMISE_ALERTS_SQL,
}
