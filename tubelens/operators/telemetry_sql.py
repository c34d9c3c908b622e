"""Reference SQL (DuckDB dialect) for configuration, collection and telemetry queries."""

from __future__ import annotations

from tubelens.operators.history_sql import half_even, instant

WATCHLIST_SCAN_SQL = """SELECT cliente AS client_name, meu_canal AS owner_handle, canais AS handles,
  CAST(coalesce(len(canais), 0) AS BIGINT) AS handle_count FROM watchlists"""

WATCHLIST_VALIDATE_SQL = """SELECT client_name, handle_count,
  CASE WHEN handle_count = 0 THEN 'empty' ELSE 'too_many' END AS reason
FROM (SELECT cliente AS client_name, CAST(coalesce(len(canais), 0) AS BIGINT) AS handle_count
      FROM watchlists) WHERE handle_count < 1 OR handle_count > 10"""

WATCHLIST_MEMBERS_SQL = """SELECT cliente AS client_name, CAST(i AS BIGINT) AS position,
  canais[i] AS channel_handle, coalesce(canais[i] = meu_canal, false) AS is_owner
FROM watchlists, range(1, coalesce(len(canais), 0) + 1) AS r(i)"""


def _ms(start: str, end: str) -> str:
    micros = f"(epoch_us({end}) - epoch_us({start}))"
    mag = half_even(f"abs({micros})", "1000", 2)
    return f"(CASE WHEN {micros} < 0 THEN -{mag} ELSE {mag} END)"


CALL_LOG_CTE = f"""call_log AS (
  SELECT run_id, client_name, endpoint, resource, page,
         {instant('called_at')} AS called_at, {instant('finished_at')} AS finished_at,
         CASE WHEN http_status = 200 THEN 'success' ELSE 'error' END AS status,
         {_ms(instant('called_at'), instant('finished_at'))} AS duration_ms,
         http_status, error_type, substr(error_message, 1, 2000) AS error_message
  FROM (SELECT DISTINCT run_id, ingested_at, client_name, endpoint, resource, page, called_at,
               finished_at, http_status, error_type, error_message, sha256(body) AS body_hash
        FROM call_envelopes))"""

API_CALL_LOG_SQL = f"WITH {CALL_LOG_CTE}\nSELECT * FROM call_log"

ENDPOINT_ERROR_RATES_SQL = f"""WITH {CALL_LOG_CTE}
SELECT run_id, endpoint, count(*) AS calls, count(*) FILTER (WHERE status = 'error') AS errors,
  CAST(count(*) FILTER (WHERE status = 'error') AS DOUBLE) / count(*) AS error_rate,
  count(*) FILTER (WHERE http_status = 403) AS quota_errors,
  count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (WHERE http_status IS NULL) AS network_errors,
  count(*) FILTER (WHERE http_status = 404) AS not_found
FROM call_log GROUP BY run_id, endpoint"""

QUOTA_USAGE_SQL = f"""WITH {CALL_LOG_CTE},
calls AS (
  SELECT client_name, called_at,
         CAST((called_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE) AS day,
         status = 'error' AND coalesce(contains(error_message, 'quotaExceeded'), false) AS refused
  FROM call_log WHERE called_at IS NOT NULL),
days AS (
  SELECT day, count(*) AS n, min(called_at) FILTER (WHERE refused) AS first_at FROM calls GROUP BY day)
SELECT day, client_name, count(*) AS calls, CAST(count(*) AS DOUBLE) / any_value(n) AS day_share,
  count(*) FILTER (WHERE refused) AS quota_errors, min(first_at) AS first_quota_error_at,
  count(*) FILTER (WHERE called_at > first_at) AS calls_after
FROM calls JOIN days USING (day) GROUP BY day, client_name"""

LATEST_RUN_ERRORS_SQL = f"""WITH {CALL_LOG_CTE},
latest AS (SELECT run_id FROM call_log ORDER BY finished_at DESC NULLS LAST, run_id DESC LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY called_at DESC NULLS LAST, client_name, endpoint,
                                        resource, page) AS BIGINT) AS recency,
  run_id, called_at, endpoint, resource, duration_ms, http_status, error_type, error_message
FROM call_log WHERE run_id = (SELECT run_id FROM latest) AND status = 'error'"""

# Latest envelope per call key, with success flags of the parsed body.
OUTCOME_CTES = f"""outcome AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, client_name, endpoint, resource, page
                                 ORDER BY called_ts DESC NULLS LAST, body DESC NULLS LAST) AS rn
    FROM (SELECT *, {instant('called_at')} AS called_ts FROM call_envelopes)) WHERE rn = 1),
flagged AS (
  SELECT *, coalesce(http_status = 200 AND json_valid(body), false) AS ok,
         coalesce(http_status = 200 AND json_valid(body)
                  AND coalesce(json_array_length(body, '$.items'), 0) > 0, false) AS found
  FROM outcome),
lookups AS (SELECT * FROM flagged WHERE endpoint = 'channels.list'),
found_ch AS (
  SELECT run_id, client_name, resource AS channel_handle, called_ts,
         json_extract_string(body, '$.items[0].id') AS channel_id,
         json_extract_string(body, '$.items[0].contentDetails.relatedPlaylists.uploads') AS playlist
  FROM lookups WHERE found),
failing AS (
  SELECT * FROM flagged WHERE endpoint IN ('playlistItems.list', 'videos.list') AND NOT ok),
video_fail AS (
  SELECT run_id, client_name, channel_handle, msg, called_ts FROM (
    SELECT c.run_id, c.client_name, c.channel_handle, f.called_ts,
           coalesce(f.error_message, 'unparsable body') AS msg,
           row_number() OVER (PARTITION BY c.run_id, c.client_name, c.channel_handle
                              ORDER BY f.called_ts, f.endpoint, f.resource,
                                       coalesce(f.error_message, 'unparsable body')) AS rn
    FROM found_ch c JOIN failing f ON f.run_id = c.run_id AND f.client_name = c.client_name
      AND ((f.endpoint = 'playlistItems.list' AND f.resource = c.playlist)
           OR (f.endpoint = 'videos.list' AND f.resource = c.channel_id))) WHERE rn = 1),
failures AS (
  SELECT run_id, client_name, resource AS channel_handle, 'channel' AS stage,
         CASE WHEN ok THEN 'no channel found' ELSE coalesce(error_message, 'unparsable body') END
           AS message
  FROM lookups WHERE NOT found
  UNION ALL
  SELECT run_id, client_name, channel_handle, 'videos', msg FROM video_fail),
counters AS (
  SELECT c.run_id, coalesce(r.requested, 0) AS requested_channels,
         coalesce(r.successful, 0) AS successful_channels,
         coalesce(r.requested, 0) - coalesce(r.successful, 0) AS failed_channels,
         coalesce(r.successful, 0) - coalesce(v.n, 0) AS successful_video_channels,
         coalesce(v.n, 0) AS failed_video_channels, c.api_calls, c.api_errors,
         coalesce(r.requested, 0) - coalesce(r.successful, 0) + coalesce(v.n, 0) AS pipeline_errors
  FROM (SELECT run_id, count(*) AS api_calls,
               count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS api_errors
        FROM outcome GROUP BY run_id) c
  LEFT JOIN (SELECT run_id, count(*) AS requested, count(*) FILTER (WHERE f) AS successful
             FROM (SELECT run_id, client_name, resource, bool_or(found) AS f FROM lookups
                   GROUP BY ALL) GROUP BY run_id) r USING (run_id)
  LEFT JOIN (SELECT run_id, count(*) AS n FROM video_fail GROUP BY run_id) v USING (run_id))"""

COLLECTION_FAILURES_SQL = f"WITH {OUTCOME_CTES}\nSELECT * FROM failures"

RUN_COUNTERS_SQL = f"""WITH {OUTCOME_CTES}
SELECT run_id, CAST(requested_channels AS BIGINT) AS requested_channels,
  CAST(successful_channels AS BIGINT) AS successful_channels,
  CAST(failed_channels AS BIGINT) AS failed_channels,
  CAST(successful_video_channels AS BIGINT) AS successful_video_channels,
  CAST(failed_video_channels AS BIGINT) AS failed_video_channels, api_calls, api_errors,
  CAST(pipeline_errors AS BIGINT) AS pipeline_errors,
  CAST(api_errors + pipeline_errors + CASE WHEN successful_channels = 0 THEN 1 ELSE 0 END AS BIGINT)
    AS total_errors
FROM counters"""

RUN_STATUS_SQL = f"""WITH {OUTCOME_CTES}
SELECT run_id,
  CASE WHEN successful_channels = 0 THEN 'error'
       WHEN failed_channels = 0 AND failed_video_channels = 0 AND api_errors = 0
            AND pipeline_errors = 0 THEN 'success' ELSE 'partial' END AS status,
  successful_channels = 0 AS fatal
FROM counters"""

REPEAT_FAILURES_SQL = f"""WITH {OUTCOME_CTES}
SELECT client_name, channel_handle, stage, count(DISTINCT run_id) AS failed_runs,
  min(run_id) AS first_run, max(run_id) AS last_run, arg_max(message, run_id) AS last_message
FROM failures GROUP BY client_name, channel_handle, stage HAVING count(DISTINCT run_id) >= 2"""

BRONZE_CHANNELS_SQL = f"""WITH {OUTCOME_CTES}
SELECT l.run_id, l.client_name,
  EXISTS (SELECT 1 FROM watchlists w WHERE w.cliente = l.client_name AND w.meu_canal = l.resource)
    AS is_owner,
  l.resource AS channel_handle,
  json_extract_string(body, '$.items[0].id') AS channel_id,
  json_extract_string(body, '$.items[0].snippet.title') AS channel_title,
  json_extract_string(body, '$.items[0].snippet.publishedAt') AS channel_published_at,
  json_extract_string(body, '$.items[0].snippet.country') AS channel_country,
  json_extract_string(body, '$.items[0].statistics.viewCount') AS view_count,
  json_extract_string(body, '$.items[0].statistics.subscriberCount') AS subscriber_count,
  json_extract_string(body, '$.items[0].statistics.videoCount') AS video_count,
  json_extract_string(body, '$.items[0].contentDetails.relatedPlaylists.uploads')
    AS uploads_playlist_id,
  l.ingested_at
FROM lookups l WHERE found"""

PLAYLIST_CTES = OUTCOME_CTES + """,
pages AS (
  SELECT *, json_extract_string(body, '$.nextPageToken') IS NOT NULL AND ok AS more
  FROM flagged WHERE endpoint = 'playlistItems.list' AND page < 2),
complete AS (
  SELECT run_id, client_name, resource, max(CASE WHEN page = 0 THEN more END) AS more FROM pages
  GROUP BY run_id, client_name, resource
  HAVING coalesce(max(CASE WHEN page = 0 THEN ok END), false)
     AND (NOT max(CASE WHEN page = 0 THEN more END)
          OR coalesce(max(CASE WHEN page = 1 THEN ok END), false))),
items AS (
  SELECT p.run_id, p.client_name, p.resource, p.page, u.idx, u.item
  FROM pages p JOIN complete c USING (run_id, client_name, resource),
  LATERAL (SELECT unnest(arr) AS item, generate_subscripts(arr, 1) - 1 AS idx
           FROM (SELECT CAST(json_extract(p.body, '$.items') AS JSON[]) AS arr)) u
  WHERE p.page = 0 OR c.more),
playlist_ids AS (
  SELECT run_id, client_name, resource AS playlist_id, video_id, min(position) AS position FROM (
    SELECT run_id, client_name, resource,
           json_extract_string(item, '$.contentDetails.videoId') AS video_id,
           CAST(page * 50 + idx AS BIGINT) AS position FROM items)
  WHERE video_id IS NOT NULL AND video_id <> ''
  GROUP BY run_id, client_name, resource, video_id)"""

PLAYLIST_VIDEO_IDS_SQL = f"WITH {PLAYLIST_CTES}\nSELECT * FROM playlist_ids"

VIDEO_REQUEST_BATCHES_SQL = f"""WITH {PLAYLIST_CTES}
SELECT run_id, client_name, playlist_id, batch,
  string_agg(video_id, ',' ORDER BY position, video_id) AS video_ids, count(*) AS id_count
FROM (SELECT *, CAST((row_number() OVER (PARTITION BY run_id, client_name, playlist_id
                                         ORDER BY position, video_id) - 1) // 50 AS BIGINT) AS batch
      FROM playlist_ids)
GROUP BY run_id, client_name, playlist_id, batch"""

RUNS_CTE = f"""runs AS (
  SELECT run_id, {instant('started_at')} AS started_at, {instant('finished_at')} AS finished_at,
         {instant('ingested_at')} AS ingested_at, status, duration_seconds, requested_channels,
         successful_channels, failed_channels, api_calls, api_errors, total_errors, gold_rows,
         error_message, data_latest_at
  FROM run_history)"""

TELEMETRY_LOAD_SQL = f"WITH {RUNS_CTE}\nSELECT * FROM runs"

LATEST_RUN_HEALTH_SQL = f"""WITH {RUNS_CTE}
SELECT run_id, finished_at, status,
  CASE status WHEN 'success' THEN 'Sucesso' WHEN 'partial' THEN 'Parcial' WHEN 'error' THEN 'Erro'
              ELSE status END AS status_label,
  duration_seconds, api_calls, api_errors, successful_channels AS channels_done,
  requested_channels AS channels_requested
FROM runs ORDER BY finished_at DESC NULLS LAST, run_id DESC LIMIT 1"""

DATA_FRESHNESS_SQL = f"""WITH {RUNS_CTE}
SELECT run_id, data_latest_at FROM runs
ORDER BY (status IN ('success', 'partial') AND data_latest_at IS NOT NULL) DESC,
         finished_at DESC NULLS LAST, run_id DESC LIMIT 1"""

RECENT_RUNS_SQL = f"""WITH {RUNS_CTE}
SELECT CAST(row_number() OVER (ORDER BY finished_at DESC NULLS LAST, run_id DESC) AS BIGINT)
    AS recency,
  run_id, finished_at, status, duration_seconds, requested_channels, successful_channels,
  failed_channels, api_calls, api_errors, gold_rows, error_message
FROM runs ORDER BY finished_at DESC NULLS LAST, run_id DESC LIMIT 20"""

CAPTURES_CTE = f"""caps AS (
  SELECT *, {instant('captured_at')} AS cap_at, row_number() OVER () AS pos FROM layer_captures)"""

LATEST_LAYER_COUNTS_SQL = f"""WITH {CAPTURES_CTE}
SELECT layer, table_name, cap_at AS captured_at, row_count FROM (
  SELECT *, row_number() OVER (PARTITION BY layer, table_name ORDER BY cap_at DESC NULLS LAST,
                                                                       pos DESC) AS rn
  FROM caps) WHERE rn = 1"""

LAYER_GROWTH_SERIES_SQL = f"""WITH {CAPTURES_CTE}
SELECT cap_at AS captured_at_utc, layer, table_name, row_count,
  row_count - lag(row_count) OVER (PARTITION BY layer, table_name ORDER BY cap_at, pos) AS row_delta
FROM caps"""


def _bronze_channel_columns(alias: str) -> str:
    j = f"{alias}.body"
    return f"""json_extract_string({j}, '$.items[0].id') AS channel_id,
  json_extract_string({j}, '$.items[0].snippet.title') AS channel_title,
  json_extract_string({j}, '$.items[0].snippet.publishedAt') AS channel_published_at,
  json_extract_string({j}, '$.items[0].snippet.country') AS channel_country,
  json_extract_string({j}, '$.items[0].statistics.viewCount') AS view_count,
  json_extract_string({j}, '$.items[0].statistics.subscriberCount') AS subscriber_count,
  json_extract_string({j}, '$.items[0].statistics.videoCount') AS video_count,
  json_extract_string({j}, '$.items[0].contentDetails.relatedPlaylists.uploads')
    AS uploads_playlist_id"""


LANDING_CTES = PLAYLIST_CTES + f""",
bch AS (
  SELECT l.run_id, l.client_name,
         EXISTS (SELECT 1 FROM watchlists w WHERE w.cliente = l.client_name
                 AND w.meu_canal = l.resource) AS is_owner,
         l.resource AS channel_handle, {_bronze_channel_columns('l')}, l.ingested_at
  FROM lookups l WHERE found),
vpages AS (SELECT * FROM flagged WHERE endpoint = 'videos.list'),
healthy AS (
  SELECT run_id, client_name, resource FROM vpages GROUP BY run_id, client_name, resource
  HAVING bool_and(ok)),
vitems AS (
  SELECT p.run_id, p.client_name, p.resource, p.page, u.idx, u.item
  FROM vpages p SEMI JOIN healthy h USING (run_id, client_name, resource),
  LATERAL (SELECT unnest(arr) AS item, generate_subscripts(arr, 1) - 1 AS idx
           FROM (SELECT CAST(json_extract(p.body, '$.items') AS JSON[]) AS arr)) u),
vfirst AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, client_name, resource, video_id
                                 ORDER BY page, idx) AS rn
    FROM (SELECT *, json_extract_string(item, '$.id') AS video_id FROM vitems)
    WHERE video_id IS NOT NULL) WHERE rn = 1),
bvid AS (
  SELECT c.run_id, c.client_name, c.channel_id, c.channel_handle, f.video_id,
         json_extract_string(f.item, '$.snippet.title') AS video_title,
         json_extract_string(f.item, '$.snippet.publishedAt') AS video_published_at,
         json_extract_string(f.item, '$.contentDetails.duration') AS video_duration,
         json_extract_string(f.item, '$.contentDetails.definition') AS video_definition,
         json_extract_string(f.item, '$.statistics.viewCount') AS view_count,
         json_extract_string(f.item, '$.statistics.likeCount') AS like_count,
         json_extract_string(f.item, '$.statistics.favoriteCount') AS favorite_count,
         json_extract_string(f.item, '$.statistics.commentCount') AS comment_count,
         c.ingested_at
  FROM vfirst f
  JOIN playlist_ids p ON p.run_id = f.run_id AND p.client_name = f.client_name
                     AND p.video_id = f.video_id
  JOIN bch c ON c.run_id = f.run_id AND c.client_name = f.client_name
            AND c.channel_id = f.resource AND c.uploads_playlist_id = p.playlist_id),
positions AS (
  SELECT cliente AS client_name, canais[i] AS channel_handle, max(i) AS pos
  FROM watchlists, range(1, coalesce(len(canais), 0) + 1) AS r(i) GROUP BY ALL),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, client_name, slug
                                 ORDER BY pos DESC NULLS LAST, channel_handle DESC) AS rn
    FROM (SELECT b.*, p.pos, lower(regexp_replace(b.channel_handle, '^@+', '')) AS slug
          FROM bch b LEFT JOIN positions p USING (client_name, channel_handle))) WHERE rn = 1),
kept_videos AS (
  SELECT v.* FROM bvid v SEMI JOIN kept k USING (run_id, client_name, channel_handle))"""

BRONZE_VIDEOS_SQL = f"WITH {LANDING_CTES}\nSELECT * FROM bvid"

BRONZE_LAND_SQL = f"""WITH {LANDING_CTES}
SELECT run_id, client_name, channel_handle, channel_id,
  client_name || '__' || slug || '.parquet' AS src FROM kept"""

LAND_COLLECTED_RUNS_SQL = f"""WITH {LANDING_CTES}
SELECT r.run_id, r.ingested_at, coalesce(c.n, 0) AS channel_rows, coalesce(v.n, 0) AS video_rows,
  coalesce(f.n, 0) AS failures
FROM (SELECT run_id, max(ingested_at) AS ingested_at FROM call_envelopes GROUP BY run_id) r
LEFT JOIN (SELECT run_id, count(*) AS n FROM kept GROUP BY run_id) c USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n FROM kept_videos GROUP BY run_id) v USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n FROM failures GROUP BY run_id) f USING (run_id)"""

STREAMING_CALL_LOG_SQL = API_CALL_LOG_SQL

TELEMETRY_APPEND_SQL = f"""WITH {OUTCOME_CTES},
st AS (
  SELECT run_id,
         CASE WHEN successful_channels = 0 THEN 'error'
              WHEN failed_channels = 0 AND failed_video_channels = 0 AND api_errors = 0
                   AND pipeline_errors = 0 THEN 'success' ELSE 'partial' END AS status
  FROM counters)
SELECT run_id, status, 'new' AS source FROM st
UNION ALL
SELECT run_id, status, 'history' FROM run_history WHERE run_id NOT IN (SELECT run_id FROM st)"""


def _snapshot_upsert_sql() -> str:
    from tubelens.operators.history_sql import SILVER_CTES, src, strip, counter
    cols = ["client_name", "is_owner", "channel_handle", "channel_id", "channel_title",
            "channel_published_at", "channel_country", "view_count", "subscriber_count",
            "video_count", "uploads_playlist_id", "ingested_at", "src"]
    rest = ", ".join(f"{c} DESC NULLS LAST" for c in cols)
    return f"""WITH {SILVER_CTES},
{LANDING_CTES},
applied AS (
  SELECT run_id, max({instant('called_at')}) AS applied FROM call_envelopes GROUP BY run_id),
new_clean AS (
  SELECT k.client_name, k.is_owner, k.channel_handle, k.channel_id,
         {strip('k.channel_title')} AS channel_title,
         {instant('k.channel_published_at')} AS channel_published_at,
         coalesce(upper(k.channel_country), 'UNKNOWN') AS channel_country,
         {counter('k.view_count')} AS view_count,
         {counter('k.subscriber_count')} AS subscriber_count,
         {counter('k.video_count')} AS video_count,
         k.uploads_playlist_id, {instant('k.ingested_at')} AS ingested_at,
         {src('k.client_name', 'k.channel_handle')} AS src, a.applied
  FROM kept k JOIN applied a USING (run_id)),
new_pick AS (
  SELECT * EXCLUDE (rn, applied) FROM (
    SELECT *, row_number() OVER (PARTITION BY client_name, channel_id, ingested_at
                                 ORDER BY applied DESC NULLS LAST, src DESC, channel_handle DESC,
                                          {rest}) AS rn
    FROM new_clean) WHERE rn = 1),
merged AS (
  SELECT s.* FROM silver_ch s
  WHERE NOT EXISTS (SELECT 1 FROM new_pick n WHERE n.client_name = s.client_name
                    AND n.channel_id = s.channel_id AND n.ingested_at = s.ingested_at)
  UNION ALL SELECT * FROM new_pick)
SELECT client_name, channel_id, ingested_at, channel_handle, subscriber_count, view_count,
  video_count, channel_title, is_owner FROM merged"""


SNAPSHOT_UPSERT_SQL = _snapshot_upsert_sql()
