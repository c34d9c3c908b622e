"""Reference SQL (DuckDB dialect) for the dashboard serving queries."""

from __future__ import annotations

from tubelens.operators.history_sql import GOLD_CTES

SERVING_CTES = GOLD_CTES + """,
cs AS (
  SELECT m.client_id, m.channel_id, m.channel_title, d.channel_handle, d.channel_country,
         d.channel_published_at, m.ingested_at, m.rank, m.is_top5, m.is_owner, m.subscriber_count,
         m.view_count, m.video_count, m.engagement_rate, m.videos_per_week, g.delta_subscribers,
         g.delta_views, g.rank_delta, g.movement, g.status_top5,
         CAST(row_number() OVER (PARTITION BY m.client_id ORDER BY m.rank NULLS LAST, m.channel_id)
              AS BIGINT) AS position
  FROM mart_snapshot m LEFT JOIN dim_channel_t d USING (channel_id)
  LEFT JOIN growth g USING (client_id, channel_id, ingested_at)),
focus AS (
  SELECT f.client_id, dc.client_name, f.channel_id, f.channel_title, f.by_owner FROM (
    SELECT client_id, channel_id, channel_title, coalesce(is_owner, false) AS by_owner,
           row_number() OVER (PARTITION BY client_id
                              ORDER BY CASE WHEN is_owner THEN 0 ELSE 1 END, position) AS rn
    FROM cs) f LEFT JOIN dim_client_t dc USING (client_id) WHERE rn = 1),
top5 AS (
  SELECT c.client_id, c.channel_id, c.position, f.channel_id AS focus_id
  FROM cs c JOIN focus f USING (client_id) WHERE c.position <= 5),
top5f AS (
  SELECT *, channel_id = focus_id AS is_focus,
         bool_or(channel_id = focus_id) OVER (PARTITION BY client_id) AS has_focus,
         max(position) OVER (PARTITION BY client_id) AS last_pos
  FROM top5),
compare AS (
  SELECT client_id, channel_id, position AS slot, is_focus FROM top5f
  WHERE has_focus OR position <> last_pos
  UNION ALL
  SELECT DISTINCT client_id, focus_id, CAST(0 AS BIGINT), true FROM top5f WHERE NOT has_focus),
chosen_videos AS (
  SELECT v.* FROM fact_vid v SEMI JOIN compare c USING (client_id, channel_id)),
lv AS (
  SELECT ch.client_id, ch.channel_id, ch.video_id, ch.ingested_at, ch.view_count, ch.like_count,
         ch.favorite_count, ch.comment_count, dv.video_title, dv.video_published_at,
         dv.video_duration_seconds, dv.video_definition, dc.channel_title
  FROM chosen_videos ch
  JOIN (SELECT client_id, max(ingested_at) AS s FROM chosen_videos GROUP BY client_id) m
    ON ch.client_id = m.client_id AND ch.ingested_at = m.s
  LEFT JOIN dim_video_t dv ON dv.video_id = ch.video_id
  LEFT JOIN dim_channel_t dc ON dc.channel_id = ch.channel_id),
lv_rate AS (
  SELECT *, CASE WHEN view_count IS NULL OR view_count = 0 THEN NULL
                 ELSE CAST(coalesce(like_count, 0) + coalesce(comment_count, 0) AS DOUBLE)
                      / view_count END AS engagement_rate
  FROM lv),
leader AS (
  SELECT client_id, channel_id AS leader_channel_id, channel_title AS leader_title,
         subscriber_count AS leader_subs FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY rank, channel_id) AS rn
    FROM cs WHERE rank IS NOT NULL) WHERE rn = 1),
gap AS (
  SELECT c.client_id, c.channel_id, c.channel_id = l.leader_channel_id AS is_leader,
         l.leader_channel_id, l.leader_title, l.leader_subs - c.subscriber_count AS subscriber_gap
  FROM cs c JOIN leader l USING (client_id)),
compared_cs AS (
  SELECT c.*, coalesce(c.channel_id = f.channel_id, false) AS is_focus
  FROM cs c SEMI JOIN compare USING (client_id, channel_id)
  LEFT JOIN (SELECT client_id, channel_id FROM focus) f ON f.client_id = c.client_id)"""


def _q(body: str) -> str:
    return f"WITH {SERVING_CTES}\n{body}"


CHANNEL_SNAPSHOT_SQL = _q("SELECT * FROM cs")
FOCUS_CHANNEL_SQL = _q("SELECT * FROM focus")
COMPARISON_SET_SQL = _q("SELECT * FROM compare")

CHANNEL_HISTORY_SQL = _q("""SELECT f.client_id, f.channel_id, f.ingested_at, d.channel_title,
  f.subscriber_count, f.view_count, f.rank,
  count(f.subscriber_count) OVER (PARTITION BY f.client_id, f.channel_id) AS points
FROM fact_ch f SEMI JOIN compare c USING (client_id, channel_id)
LEFT JOIN dim_channel_t d ON d.channel_id = f.channel_id""")

LATEST_VIDEOS_SQL = _q("SELECT * FROM lv")

VIDEO_ENGAGEMENT_SQL = _q(
    "SELECT client_id, channel_id, video_id, view_count, engagement_rate FROM lv_rate")

TOP_VIDEOS_SQL = _q("""SELECT client_id, video_rank, channel_id, video_id, video_title,
  channel_title, view_count, engagement_rate FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY client_id
                                    ORDER BY view_count DESC NULLS LAST, video_id, channel_id)
                 AS BIGINT) AS video_rank
  FROM lv_rate) WHERE video_rank <= 10""")

METRIC_LEADERBOARD_SQL = _q("""SELECT client_id, metric,
  CAST(row_number() OVER (PARTITION BY client_id, metric ORDER BY value DESC, channel_id)
       AS BIGINT) AS place,
  channel_id, channel_title, value, is_focus
FROM (
  SELECT client_id, channel_id, channel_title, is_focus, 'subscriber_count' AS metric,
         CAST(subscriber_count AS DOUBLE) AS value FROM compared_cs
  UNION ALL
  SELECT client_id, channel_id, channel_title, is_focus, 'engagement_rate',
         CAST(engagement_rate AS DOUBLE) FROM compared_cs
  UNION ALL
  SELECT client_id, channel_id, channel_title, is_focus, 'videos_per_week',
         CAST(videos_per_week AS DOUBLE) FROM compared_cs) u
WHERE value IS NOT NULL""")

SIZE_VS_ENGAGEMENT_SQL = _q("""SELECT client_id, channel_id, channel_title, subscriber_count,
  engagement_rate, view_count, videos_per_week, is_focus
FROM compared_cs WHERE subscriber_count IS NOT NULL AND engagement_rate IS NOT NULL""")

CHANNEL_KPIS_SQL = _q("""SELECT c.client_id, c.channel_id, c.subscriber_count, c.delta_subscribers,
  c.view_count, c.delta_views, c.rank, c.rank_delta, c.engagement_rate, c.videos_per_week,
  s.watchlist_size, s.snapshot_at
FROM cs c JOIN focus f ON f.client_id = c.client_id AND f.channel_id = c.channel_id
JOIN (SELECT client_id, count(*) AS watchlist_size, max(ingested_at) AS snapshot_at
      FROM cs GROUP BY client_id) s ON s.client_id = c.client_id""")

RANKING_TABLE_SQL = _q("""SELECT client_id, channel_id, position, rank,
  CASE WHEN is_owner THEN channel_title || ' · seu canal' ELSE channel_title END AS label,
  subscriber_count, delta_subscribers, delta_views,
  CASE movement WHEN 'subiu' THEN '↑ Subiu' WHEN 'desceu' THEN '↓ Desceu'
                WHEN 'estavel' THEN '→ Estável' WHEN 'novo' THEN '● Novo' ELSE '—' END
    AS movement_label,
  CASE status_top5 WHEN 'entrou' THEN 'Entrou' WHEN 'saiu' THEN 'Saiu'
                   WHEN 'permaneceu' THEN 'Permaneceu' WHEN 'fora' THEN 'Fora'
                   WHEN 'novo' THEN 'Novo' ELSE '—' END AS top5_label,
  engagement_rate, videos_per_week
FROM cs""")

GAP_TO_LEADER_SQL = _q("SELECT * FROM gap")

ENGAGEMENT_VS_MEDIAN_SQL = _q("""SELECT c.client_id, c.channel_id, c.engagement_rate,
  m.median_engagement,
  CASE WHEN c.engagement_rate IS NULL OR m.median_engagement IS NULL THEN NULL
       WHEN c.engagement_rate >= m.median_engagement THEN 'acima' ELSE 'abaixo' END
    AS versus_median
FROM cs c LEFT JOIN (SELECT client_id, median(engagement_rate) AS median_engagement
                     FROM cs GROUP BY client_id) m USING (client_id)""")

DASHBOARD_REFRESH_SQL = _q("""SELECT d.client_id, d.client_name,
  CAST(coalesce(s.n, 0) AS BIGINT) AS watchlist_size, f.channel_id AS focus_channel_id,
  CAST(coalesce(k.n, 0) AS BIGINT) AS compared, g.channel_id AS leader_channel_id,
  s.snapshot_at
FROM dim_client_t d
LEFT JOIN (SELECT client_id, count(*) AS n, max(ingested_at) AS snapshot_at FROM cs
           GROUP BY client_id) s USING (client_id)
LEFT JOIN focus f ON f.client_id = d.client_id
LEFT JOIN (SELECT client_id, count(*) AS n FROM compare GROUP BY client_id) k
  ON k.client_id = d.client_id
LEFT JOIN (SELECT client_id, channel_id FROM gap WHERE is_leader) g ON g.client_id = d.client_id""")
