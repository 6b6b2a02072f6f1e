"""Reference SQL for tests: what some jobs must return, stated directly.

Each constant is one DuckDB query over the input tables registered as views
under their own names (``quake_events``, ``quake_deliveries``, ``places``...).
They are deliberately naive (brute-force nearest place, row-at-a-time window
logic) so that they state the rules rather than the distributed plan, and
tests compare the Spark jobs with them. Times are treated as UTC.
"""

# ISO 8601 feed time text: 'T' or space, optional fraction, optional Z or offset.
_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_WALL = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:(\.\d{1,6})\d*)?(?:Z|[+-]\d{2}:\d{2})?$"


def _parsed(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_SHAPE}') THEN "
            f"TRY_CAST(regexp_replace({col}, '{_WALL}', '\\1 \\2\\3') AS TIMESTAMP) END")


_DELIVERIES_PARSED = f"""
  dedup AS (SELECT DISTINCT ON (poll_id, pos) * FROM quake_deliveries),
  parsed AS (
    SELECT *, {_parsed('otime')} AS ot, {_parsed('updated')} AS ut FROM dedup),
  typed AS (
    SELECT poll_id, pos, received_at, coalesce(eventID, '') AS event_id,
           ot AS otime, ut AS updated, coalesce(mag, 0.0) AS mag,
           coalesce(magType, '') AS mag_type, coalesce(lat, 0.0) AS lat,
           coalesce(lon, 0.0) AS lon, coalesce(depth, 0.0) AS depth,
           coalesce(agency, '') AS agency, coalesce(status, '') AS status,
           coalesce(estatus, '') AS estatus, coalesce(emode, '') AS emode,
           coalesce(felt, false) AS felt, coalesce(region, '') AS region
    FROM parsed WHERE ot IS NOT NULL AND ut IS NOT NULL)"""

# Accepted deliveries, one per (poll_id, pos), typed with the poller's defaults.
DELIVERIES_TYPED_SQL = f"WITH {_DELIVERIES_PARSED} SELECT * FROM typed"

# Deliveries with a missing or unreadable origin or revision time.
EVENT_REJECTS_SQL = f"""
WITH {_DELIVERIES_PARSED}
SELECT poll_id, pos, eventID, CASE WHEN ot IS NULL THEN 'otime' ELSE 'updated' END AS reason
FROM parsed WHERE ot IS NULL OR ut IS NULL"""

_UPSERT = f"""
  {_DELIVERIES_PARSED},
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY received_at, poll_id, pos) AS first_rank,
              row_number() OVER (PARTITION BY event_id
                                 ORDER BY received_at DESC, poll_id DESC, pos DESC) AS last_rank
    FROM typed),
  firsts AS (SELECT event_id, otime AS first_otime FROM ranked WHERE first_rank = 1),
  lasts AS (SELECT * FROM ranked WHERE last_rank = 1),
  result AS (
    SELECT coalesce(e.event_id, l.event_id) AS event_id,
           CASE WHEN e.event_id IS NOT NULL THEN e.otime ELSE f.first_otime END AS otime,
           CASE WHEN l.event_id IS NOT NULL THEN l.updated ELSE e.updated END AS updated,
           CASE WHEN l.event_id IS NOT NULL THEN l.mag ELSE e.mag END AS mag,
           CASE WHEN l.event_id IS NOT NULL THEN l.mag_type ELSE e.mag_type END AS mag_type,
           CASE WHEN l.event_id IS NOT NULL THEN l.lat ELSE e.lat END AS lat,
           CASE WHEN l.event_id IS NOT NULL THEN l.lon ELSE e.lon END AS lon,
           CASE WHEN l.event_id IS NOT NULL THEN l.depth ELSE e.depth END AS depth,
           CASE WHEN l.event_id IS NOT NULL THEN l.agency ELSE e.agency END AS agency,
           CASE WHEN l.event_id IS NOT NULL THEN l.status ELSE e.status END AS status,
           CASE WHEN l.event_id IS NOT NULL THEN l.estatus ELSE e.estatus END AS estatus,
           CASE WHEN l.event_id IS NOT NULL THEN l.emode ELSE e.emode END AS emode,
           CASE WHEN l.event_id IS NOT NULL THEN l.felt ELSE e.felt END AS felt,
           CASE WHEN l.event_id IS NOT NULL THEN l.region ELSE e.region END AS region,
           CASE WHEN l.event_id IS NOT NULL THEN TIMESTAMP '2026-02-02 12:00:00'
                ELSE e.etldate END AS etldate,
           l.event_id IS NOT NULL AS arrived
    FROM quake_events e
    FULL OUTER JOIN lasts l ON e.event_id = l.event_id
    LEFT JOIN firsts f ON f.event_id = l.event_id)"""

# The event table after all deliveries (as of 2026-02-02 12:00:00); point as x/y.
EVENT_UPSERT_SQL = f"""
WITH {_UPSERT}
SELECT event_id, otime, updated, mag, mag_type, lat, lon, depth, agency, status, estatus,
       emode, felt, region, etldate,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL
            THEN {{'x': lon, 'y': lat}} END AS the_geom
FROM result"""

# Change kind per event with an accepted delivery.
STATE_CHANGES_SQL = f"""
WITH {_UPSERT}
SELECT r.event_id,
       CASE WHEN e.event_id IS NULL THEN 'inserted'
            WHEN r.otime IS NOT DISTINCT FROM e.otime AND r.updated IS NOT DISTINCT FROM e.updated
             AND r.mag IS NOT DISTINCT FROM e.mag AND r.mag_type IS NOT DISTINCT FROM e.mag_type
             AND r.lat IS NOT DISTINCT FROM e.lat AND r.lon IS NOT DISTINCT FROM e.lon
             AND r.depth IS NOT DISTINCT FROM e.depth AND r.agency IS NOT DISTINCT FROM e.agency
             AND r.status IS NOT DISTINCT FROM e.status
             AND r.estatus IS NOT DISTINCT FROM e.estatus
             AND r.emode IS NOT DISTINCT FROM e.emode AND r.felt IS NOT DISTINCT FROM e.felt
             AND r.region IS NOT DISTINCT FROM e.region THEN 'redelivered'
            ELSE 'updated' END AS change
FROM result r LEFT JOIN quake_events e ON e.event_id = r.event_id
WHERE r.arrived"""

# Events whose final revision time is older than their newest accepted revision.
STALE_OVERWRITES_SQL = f"""
WITH {_UPSERT},
  newest AS (SELECT event_id, max(updated) AS newest_updated FROM typed GROUP BY event_id)
SELECT r.event_id, r.updated AS current_updated, n.newest_updated,
       (SELECT count(*) FROM typed t
        WHERE t.event_id = r.event_id AND t.updated > r.updated) AS newer_arrivals
FROM result r JOIN newest n ON n.event_id = r.event_id
WHERE r.updated < n.newest_updated"""

# Redelivery counts per event.
DELIVERY_REDUNDANCY_SQL = f"""
WITH {_DELIVERIES_PARSED}
SELECT event_id, count(*) AS deliveries, count(DISTINCT updated) AS revisions,
       count(DISTINCT poll_id) AS polls, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM typed GROUP BY event_id"""

# Deliveries received more than one hour after their revision time.
LATE_DELIVERIES_SQL = f"""
WITH {_DELIVERIES_PARSED}
SELECT poll_id, pos, event_id, updated, received_at,
       (epoch_us(received_at) - epoch_us(timezone('UTC', updated))) / 1e6 AS lag_seconds
FROM typed
WHERE received_at > timezone('UTC', updated) + INTERVAL 1 HOUR"""

_WINDOWS = """
  ordered AS (
    SELECT *, coalesce(http_status = 200, false) AS succeeded,
           max(CASE WHEN coalesce(http_status = 200, false) THEN started_at END) OVER (
             PARTITION BY endpoint, run_id ORDER BY started_at, poll_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_ok,
           min(started_at) OVER (PARTITION BY run_id) AS run_start
    FROM feed_polls),
  windows AS (
    SELECT poll_id, run_id, succeeded,
           coalesce(last_ok, timezone('UTC', make_timestamp(
             year(timezone('UTC', run_start)), 1, 1, 0, 0, 0))) - INTERVAL 1 HOUR AS lo,
           started_at AS hi
    FROM ordered)"""

# The window each poll asked for.
POLL_WINDOWS_SQL = f"WITH {_WINDOWS} SELECT * FROM windows"

# Stored events each successful poll window covers.
POLL_REPLAY_SQL = f"""
WITH {_WINDOWS}
SELECT w.poll_id, e.event_id, e.updated
FROM windows w JOIN quake_events e
  ON timezone('UTC', e.updated) BETWEEN w.lo AND w.hi
WHERE w.succeeded"""

# Daily poller health per endpoint.
POLL_OUTCOMES_BY_DAY_SQL = """
WITH firsts AS (
  SELECT run_id, arg_min(poll_id, (started_at, poll_id)) AS first_poll
  FROM feed_polls GROUP BY run_id)
SELECT endpoint, CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS polls,
       count(*) FILTER (WHERE http_status = 200) AS ok,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS http_errors,
       count(*) FILTER (WHERE http_status IS NULL) AS no_response,
       count(*) FILTER (WHERE p.poll_id = f.first_poll) AS restarts
FROM feed_polls p JOIN firsts f USING (run_id)
GROUP BY ALL"""

# Nearest place of every stored event, by brute force over all places.
NEAREST_PLACE_IDS_SQL = """
WITH pairs AS (
  SELECT e.event_id, p.geonameid, p.name,
         (e.lon - p.longitude) * (e.lon - p.longitude)
         + (e.lat - p.latitude) * (e.lat - p.latitude) AS d2
  FROM quake_events e, places p
  WHERE e.lat IS NOT NULL AND e.lon IS NOT NULL
    AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL)
SELECT event_id, arg_min(geonameid, (d2, geonameid, name)) AS geonameid, min(d2) AS d2
FROM pairs GROUP BY event_id"""

# Events whose nearest place (brute force) has no known country.
EVENTS_WITHOUT_COUNTRY_SQL = """
WITH pairs AS (
  SELECT e.event_id, p.geonameid, p.name, p.country,
         (e.lon - p.longitude) * (e.lon - p.longitude)
         + (e.lat - p.latitude) * (e.lat - p.latitude) AS d2
  FROM quake_events e, places p
  WHERE e.lat IS NOT NULL AND e.lon IS NOT NULL
    AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL),
  best AS (
    SELECT event_id, arg_min({'name': name, 'country': country},
                             (d2, geonameid, name, country)) AS b
    FROM pairs GROUP BY event_id)
SELECT event_id, b.name AS nearest_place, b.country AS place_country
FROM best
WHERE b.country IS NULL OR b.country NOT IN (SELECT iso_alpha2 FROM countries)"""

# Occupied 5-degree cells of the gazetteer.
PLACE_CELLS_SQL = """
SELECT CAST(floor(longitude / 5) AS INTEGER) AS cell_x,
       CAST(floor(latitude / 5) AS INTEGER) AS cell_y,
       count(DISTINCT geonameid) AS places, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon, min(geonameid) AS rep_geonameid
FROM places WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL"""

# Null or repeated keys of the four keyed tables.
KEY_VIOLATIONS_SQL = """
SELECT 'quake_events' AS table_name, CAST(event_id AS VARCHAR) AS key_value,
       count(*) AS rows, count(DISTINCT quake_events) AS distinct_rows
FROM quake_events GROUP BY event_id HAVING event_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'places', CAST(geonameid AS VARCHAR), count(*), count(DISTINCT places)
FROM places GROUP BY geonameid HAVING geonameid IS NULL OR count(*) > 1
UNION ALL
SELECT 'alternate_names', CAST(alternatenameid AS VARCHAR), count(*),
       count(DISTINCT alternate_names)
FROM alternate_names GROUP BY alternatenameid
HAVING alternatenameid IS NULL OR count(*) > 1
UNION ALL
SELECT 'countries', CAST(iso_alpha2 AS VARCHAR), count(*), count(DISTINCT countries)
FROM countries GROUP BY iso_alpha2 HAVING iso_alpha2 IS NULL OR count(*) > 1"""

# Countries whose place id names no place.
COUNTRY_ORPHANS_SQL = """
SELECT iso_alpha2, geonameid FROM countries c
WHERE geonameid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM places p WHERE p.geonameid = c.geonameid)"""

# Distinct alternate-name rows whose place id names no place.
ALTERNATE_NAME_ORPHANS_SQL = """
SELECT alternatenameid, geonameid, alternatename
FROM (SELECT DISTINCT * FROM alternate_names) a
WHERE geonameid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM places p WHERE p.geonameid = a.geonameid)"""

REFERENCE_SQL: dict[str, str] = {
    "deliveries_typed": DELIVERIES_TYPED_SQL,
    "event_rejects": EVENT_REJECTS_SQL,
    "event_upsert": EVENT_UPSERT_SQL,
    "state_changes": STATE_CHANGES_SQL,
    "stale_overwrites": STALE_OVERWRITES_SQL,
    "delivery_redundancy": DELIVERY_REDUNDANCY_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "poll_windows": POLL_WINDOWS_SQL,
    "poll_replay": POLL_REPLAY_SQL,
    "poll_outcomes_by_day": POLL_OUTCOMES_BY_DAY_SQL,
    "nearest_place_ids": NEAREST_PLACE_IDS_SQL,
    "events_without_country": EVENTS_WITHOUT_COUNTRY_SQL,
    "place_cells": PLACE_CELLS_SQL,
    "key_violations": KEY_VIOLATIONS_SQL,
    "country_orphans": COUNTRY_ORPHANS_SQL,
    "alternate_name_orphans": ALTERNATE_NAME_ORPHANS_SQL,
}
