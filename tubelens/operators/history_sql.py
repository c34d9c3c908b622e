"""Reference SQL (DuckDB dialect) for the history and gold queries.

Each constant restates one query over the landed tables, registered as
views under their table names, with windows instead of grouped picks. The
tests run both and compare results; ties are broken the same way: a
grouped ``max`` over a struct matches ``ORDER BY ... DESC NULLS LAST``.
"""

from __future__ import annotations

from tubelens.functions.parse import DURATION_PATTERN, INSTANT_PATTERN
from tubelens.functions.text import UNICODE_SPACE_CODES

_DURATION = DURATION_PATTERN.replace(r"\A", "").replace(r"\z", "")
_INSTANT = INSTANT_PATTERN.replace(r"\A", "").replace(r"\z", "")


def counter(col: str) -> str:
    d = f"TRY_CAST({col} AS DECIMAL(38,18))"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def instant(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{_INSTANT}') "
            f"THEN TRY_CAST({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)")


def duration(col: str) -> str:
    parts = [f"coalesce(TRY_CAST(nullif(regexp_extract({col}, '{_DURATION}', {i}), '') AS BIGINT), 0)"
             for i in (1, 2, 3)]
    return (f"(CASE WHEN regexp_full_match({col}, '{_DURATION}') "
            f"THEN {parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} END)")


_SPACES_SQL = " || ".join(f"chr({c})" for c in UNICODE_SPACE_CODES)


def strip(col: str) -> str:
    return f"trim({col}, {_SPACES_SQL})"


def src(client: str, handle: str) -> str:
    return f"({client} || '__' || lower(regexp_replace({handle}, '^@+', '')) || '.parquet')"


def half_even(num: str, den: str, digits: int) -> str:
    scale = 10 ** digits
    n = f"(CAST({num} AS BIGINT) * {scale})"
    d = f"CAST({den} AS BIGINT)"
    q = f"({n} // {d})"
    r2 = f"(2 * ({n} - {q} * {d}))"
    return (f"(CAST({q} + CASE WHEN {r2} > {d} OR ({r2} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END "
            f"AS DOUBLE) / {float(scale)})")


_CH_COLS = ["client_name", "is_owner", "channel_handle", "channel_id", "channel_title",
            "channel_published_at", "channel_country", "view_count", "subscriber_count",
            "video_count", "uploads_playlist_id", "ingested_at", "src"]
_VID_COLS = ["client_name", "channel_id", "channel_handle", "video_id", "video_title",
             "video_published_at", "video_duration", "video_duration_seconds", "video_definition",
             "view_count", "like_count", "favorite_count", "comment_count", "ingested_at", "src"]


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


SILVER_CTES = f"""
ch_clean AS (
  SELECT client_name, is_owner, channel_handle, channel_id,
         {strip('channel_title')} AS channel_title,
         {instant('channel_published_at')} AS channel_published_at,
         coalesce(upper(channel_country), 'UNKNOWN') AS channel_country,
         {counter('view_count')} AS view_count,
         {counter('subscriber_count')} AS subscriber_count,
         {counter('video_count')} AS video_count,
         uploads_playlist_id,
         {instant('ingested_at')} AS ingested_at,
         {src('client_name', 'channel_handle')} AS src
  FROM channel_snapshots),
silver_ch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY client_name, channel_id, ingested_at
                                 ORDER BY src DESC, channel_handle DESC, {_desc(_CH_COLS)}) AS rn
    FROM ch_clean) WHERE rn = 1),
vid_clean AS (
  SELECT client_name, channel_id, channel_handle, video_id,
         {strip('video_title')} AS video_title,
         {instant('video_published_at')} AS video_published_at,
         video_duration,
         {duration('video_duration')} AS video_duration_seconds,
         video_definition,
         {counter('view_count')} AS view_count,
         {counter('like_count')} AS like_count,
         {counter('favorite_count')} AS favorite_count,
         {counter('comment_count')} AS comment_count,
         {instant('ingested_at')} AS ingested_at,
         {src('client_name', 'channel_handle')} AS src
  FROM video_snapshots),
silver_vid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY client_name, video_id, ingested_at
                                 ORDER BY src DESC, channel_handle DESC, {_desc(_VID_COLS)}) AS rn
    FROM vid_clean) WHERE rn = 1)"""

CANONICAL_CTES = SILVER_CTES + """,
latest_client AS (
  SELECT channel_id, client_name, is_owner FROM (
    SELECT channel_id, client_name, is_owner,
           row_number() OVER (PARTITION BY channel_id
                              ORDER BY ingested_at DESC NULLS LAST, src DESC NULLS LAST,
                                       client_name DESC, is_owner DESC NULLS LAST) AS rn
    FROM silver_ch) WHERE rn = 1),
canon_ch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.* REPLACE (l.client_name AS client_name, l.is_owner AS is_owner),
           row_number() OVER (PARTITION BY l.client_name, s.channel_id, s.ingested_at
                              ORDER BY s.ingested_at DESC NULLS LAST, s.src DESC NULLS LAST) AS rn
    FROM silver_ch s JOIN latest_client l USING (channel_id)) WHERE rn = 1),
canon_vid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT v.* REPLACE (coalesce(l.client_name, v.client_name) AS client_name),
           row_number() OVER (PARTITION BY coalesce(l.client_name, v.client_name), v.channel_id,
                                           v.video_id, v.ingested_at
                              ORDER BY v.ingested_at DESC NULLS LAST, v.src DESC NULLS LAST) AS rn
    FROM silver_vid v LEFT JOIN latest_client l USING (channel_id)) WHERE rn = 1)"""

GOLD_CTES = CANONICAL_CTES + """,
dim_client_t AS (
  SELECT CAST(row_number() OVER (ORDER BY c.client_name) AS BIGINT) AS client_id, c.client_name,
         o.channel_handle AS owner_handle
  FROM (SELECT DISTINCT client_name FROM canon_ch) c
  LEFT JOIN (
    SELECT client_name, channel_handle FROM (
      SELECT client_name, channel_handle,
             row_number() OVER (PARTITION BY client_name
                                ORDER BY ingested_at NULLS FIRST, src NULLS FIRST,
                                         channel_handle NULLS FIRST) AS rn
      FROM canon_ch WHERE is_owner) WHERE rn = 1) o USING (client_name)),
dim_channel_t AS (
  SELECT channel_id, channel_handle, channel_title, channel_country, channel_published_at FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id
                                 ORDER BY ingested_at NULLS FIRST, src NULLS FIRST) AS rn
    FROM canon_ch) WHERE rn = 1),
dim_video_t AS (
  SELECT video_id, channel_id, video_title, video_published_at, video_duration,
         video_duration_seconds, video_definition FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id
                                 ORDER BY ingested_at NULLS FIRST, src NULLS FIRST,
                                          channel_id NULLS FIRST) AS rn
    FROM canon_vid) WHERE rn = 1),
fact_ch_ranked AS (
  SELECT d.client_id, c.*,
         CAST(row_number() OVER (PARTITION BY d.client_id, c.ingested_at
                                 ORDER BY c.subscriber_count DESC NULLS LAST, c.src,
                                          c.channel_id) AS BIGINT) AS rn
  FROM canon_ch c JOIN dim_client_t d USING (client_name)),
fact_ch AS (
  SELECT client_id, channel_id, ingested_at, subscriber_count, view_count, video_count,
         CASE WHEN subscriber_count IS NOT NULL THEN rn END AS rank,
         CASE WHEN subscriber_count IS NOT NULL THEN rn <= 5 END AS is_top5,
         is_owner
  FROM fact_ch_ranked),
fact_vid_full AS (
  SELECT d.client_id, v.* FROM canon_vid v LEFT JOIN dim_client_t d USING (client_name)),
fact_vid AS (
  SELECT client_id, channel_id, video_id, ingested_at, view_count, like_count, favorite_count,
         comment_count FROM fact_vid_full),
growth_lag AS (
  SELECT *,
         lag(subscriber_count) OVER w AS prev_subs, lag(view_count) OVER w AS prev_views,
         lag(rank) OVER w AS prev_rank, lag(is_top5) OVER w AS was_top5
  FROM fact_ch WINDOW w AS (PARTITION BY client_id, channel_id ORDER BY ingested_at)),
growth AS (
  SELECT client_id, channel_id, ingested_at, subscriber_count,
         subscriber_count - prev_subs AS delta_subscribers, view_count,
         view_count - prev_views AS delta_views, rank, prev_rank, prev_rank - rank AS rank_delta,
         CASE WHEN prev_rank IS NULL THEN 'novo' WHEN rank IS NULL THEN NULL
              WHEN rank < prev_rank THEN 'subiu' WHEN rank > prev_rank THEN 'desceu'
              ELSE 'estavel' END AS movement,
         is_top5, was_top5,
         CASE WHEN was_top5 IS NULL THEN 'novo' WHEN is_top5 IS NULL THEN NULL
              WHEN is_top5 AND NOT was_top5 THEN 'entrou'
              WHEN NOT is_top5 AND was_top5 THEN 'saiu'
              WHEN is_top5 AND was_top5 THEN 'permaneceu' ELSE 'fora' END AS status_top5
  FROM growth_lag),
newest AS (SELECT max(ingested_at) AS t FROM fact_ch),
latest_ch AS (SELECT f.* FROM fact_ch f JOIN newest n ON f.ingested_at = n.t),
video_sums AS (
  SELECT client_id, channel_id,
         CAST(coalesce(sum(like_count), 0) AS BIGINT) AS likes,
         CAST(coalesce(sum(comment_count), 0) AS BIGINT) AS comments,
         CAST(coalesce(sum(view_count), 0) AS BIGINT) AS views,
         count(*) AS n,
         coalesce(date_sub('day', min(video_published_at), max(video_published_at)), 0) AS days
  FROM fact_vid_full f JOIN newest x ON f.ingested_at = x.t
  GROUP BY client_id, channel_id),
video_metrics AS (
  SELECT client_id, channel_id,
         CASE WHEN views = 0 THEN 0.0 ELSE """ + half_even("likes + comments", "views", 5) + """ END
           AS engagement_rate,
         """ + half_even("7 * n", "greatest(days, 7)", 2) + """ AS videos_per_week
  FROM video_sums),
mart_snapshot AS (
  SELECT l.client_id, l.channel_id, d.channel_title, l.ingested_at, l.rank, l.is_top5,
         l.is_owner, l.subscriber_count, l.view_count, l.video_count, m.engagement_rate,
         m.videos_per_week,
         CAST(row_number() OVER (ORDER BY l.client_id, l.rank NULLS LAST, l.channel_id) AS BIGINT)
           AS position
  FROM latest_ch l LEFT JOIN dim_channel_t d USING (channel_id)
  LEFT JOIN video_metrics m USING (client_id, channel_id))"""


def _q(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


SILVER_CHANNELS_SQL = _q(SILVER_CTES, """SELECT client_name, is_owner, channel_handle, channel_id,
  channel_title, channel_published_at, channel_country, view_count, subscriber_count, video_count,
  uploads_playlist_id, ingested_at FROM silver_ch""")

SILVER_VIDEOS_SQL = _q(SILVER_CTES, """SELECT client_name, channel_id, channel_handle, video_id,
  video_title, video_published_at, video_duration, video_duration_seconds, video_definition,
  view_count, like_count, favorite_count, comment_count, ingested_at FROM silver_vid""")

VIDEO_DURATIONS_SQL = f"""SELECT video_duration, {duration('video_duration')} AS seconds
FROM (SELECT DISTINCT video_duration FROM video_snapshots WHERE video_duration IS NOT NULL)"""

BRONZE_SCAN_SQL = f"""SELECT client_name, channel_handle, channel_id, ingested_at,
  {src('client_name', 'channel_handle')} AS src FROM channel_snapshots"""

LATEST_CHANNEL_CLIENT_SQL = _q(CANONICAL_CTES, "SELECT channel_id, client_name, is_owner FROM latest_client")

CANONICAL_CHANNELS_SQL = _q(CANONICAL_CTES, """SELECT client_name, channel_id, ingested_at, is_owner,
  channel_handle, subscriber_count, view_count, video_count FROM canon_ch""")

CANONICAL_VIDEOS_SQL = _q(CANONICAL_CTES, """SELECT client_name, channel_id, video_id, ingested_at,
  view_count, like_count, favorite_count, comment_count FROM canon_vid""")

CLIENT_REASSIGNMENTS_SQL = _q(CANONICAL_CTES, """SELECT s.client_name AS from_client,
  l.client_name AS to_client, s.channel_id, count(*) AS rows, min(s.ingested_at) AS first_at,
  max(s.ingested_at) AS last_at
FROM silver_ch s JOIN latest_client l USING (channel_id)
WHERE s.client_name <> l.client_name
GROUP BY s.client_name, l.client_name, s.channel_id""")

SHARED_CHANNEL_REPORT_SQL = _q(CANONICAL_CTES, """SELECT p.channel_id, p.client_count, p.clients,
  l.client_name AS kept_client
FROM (SELECT channel_id, count(DISTINCT client_name) AS client_count,
             list_sort(list(DISTINCT client_name)) AS clients
      FROM silver_ch GROUP BY channel_id HAVING count(DISTINCT client_name) >= 2) p
LEFT JOIN latest_client l USING (channel_id)""")

DIM_CLIENT_SQL = _q(GOLD_CTES, "SELECT client_id, client_name, owner_handle FROM dim_client_t")
DIM_CHANNEL_SQL = _q(GOLD_CTES, "SELECT * FROM dim_channel_t")
DIM_VIDEO_SQL = _q(GOLD_CTES, "SELECT * FROM dim_video_t")
FACT_CHANNEL_STATS_SQL = _q(GOLD_CTES, "SELECT * FROM fact_ch")
FACT_VIDEO_STATS_SQL = _q(GOLD_CTES, "SELECT * FROM fact_vid")
MART_CHANNEL_GROWTH_SQL = _q(GOLD_CTES, "SELECT * FROM growth")
TOP5_TRANSITIONS_SQL = _q(GOLD_CTES, """SELECT d.client_name, g.channel_id, g.ingested_at,
  g.status_top5, g.rank, g.prev_rank, g.subscriber_count, g.delta_subscribers
FROM growth g JOIN dim_client_t d USING (client_id) WHERE g.status_top5 IN ('entrou', 'saiu')""")
LATEST_SNAPSHOT_SQL = _q(GOLD_CTES, "SELECT * FROM latest_ch")
CHANNEL_ENGAGEMENT_SQL = _q(GOLD_CTES, "SELECT client_id, channel_id, engagement_rate FROM video_metrics")
POSTING_CADENCE_SQL = _q(GOLD_CTES, "SELECT client_id, channel_id, videos_per_week FROM video_metrics")
MART_CHANNEL_SNAPSHOT_SQL = _q(GOLD_CTES, "SELECT * FROM mart_snapshot")
HISTORY_SUMMARY_SQL = _q(GOLD_CTES, """
SELECT 'dim_client' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS snapshots FROM dim_client_t
UNION ALL SELECT 'dim_channel', count(*), NULL FROM dim_channel_t
UNION ALL SELECT 'dim_video', count(*), NULL FROM dim_video_t
UNION ALL SELECT 'fact_channel_stats', count(*), count(DISTINCT ingested_at) FROM fact_ch
UNION ALL SELECT 'fact_video_stats', count(*), count(DISTINCT ingested_at) FROM fact_vid
UNION ALL SELECT 'mart_channel_growth', count(*), count(DISTINCT ingested_at) FROM growth
UNION ALL SELECT 'mart_channel_snapshot', count(*), count(DISTINCT ingested_at) FROM mart_snapshot""")

STREAM_SNAPSHOTS_SQL = SILVER_CHANNELS_SQL


def _rejects(table: str, source: str, checks: list[tuple[str, str]]) -> str:
    return "\n  UNION ALL\n  ".join(
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS raw, "
        f"{col} IS NOT NULL AND {cleaned} IS NULL AS rejected FROM {source}"
        for col, cleaned in checks)


COERCION_REJECTS_SQL = f"""SELECT table_name, column_name, count(*) AS rejected_rows,
  min(raw) AS example
FROM (
  {_rejects('channels', 'channel_snapshots', [(c, counter(c)) for c in ('view_count', 'subscriber_count', 'video_count')] + [(c, instant(c)) for c in ('channel_published_at', 'ingested_at')])}
  UNION ALL
  {_rejects('videos', 'video_snapshots', [(c, counter(c)) for c in ('view_count', 'like_count', 'favorite_count', 'comment_count')] + [(c, instant(c)) for c in ('video_published_at', 'ingested_at')] + [('video_duration', duration('video_duration'))])})
WHERE rejected GROUP BY table_name, column_name"""

GOLD_REFRESH_SQL = _q(GOLD_CTES, """
SELECT 'dim_client' AS table_name, count(*) AS row_count FROM dim_client_t
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel_t
UNION ALL SELECT 'dim_video', count(*) FROM dim_video_t
UNION ALL SELECT 'fact_channel_stats', count(*) FROM fact_ch
UNION ALL SELECT 'fact_video_stats', count(*) FROM fact_vid
UNION ALL SELECT 'mart_channel_growth', count(*) FROM growth
UNION ALL SELECT 'mart_channel_snapshot', count(*) FROM mart_snapshot""")

GOLD_LOAD_SQL = f"""SELECT table_name, row_count,
  table_name IN ('dim_channel', 'dim_client', 'fact_channel_stats', 'mart_channel_growth',
                 'mart_channel_snapshot') AS required
FROM ({GOLD_REFRESH_SQL})"""

RANK_MOVEMENT_SQL = _q(GOLD_CTES, """SELECT client_id, channel_id, ingested_at, rank, prev_rank,
  rank_delta, movement FROM growth""")
