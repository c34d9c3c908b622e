"""Reference SQL (DuckDB dialect) for the trend queries."""

from __future__ import annotations

from tubelens.operators.history_sql import GOLD_CTES, half_even


def _q(body: str) -> str:
    if body.startswith("WITH "):
        return f"WITH {GOLD_CTES},\n{body[len('WITH '):]}"
    return f"WITH {GOLD_CTES}\n{body}"


ENGAGEMENT_HISTORY_SQL = _q("""SELECT client_id, channel_id, ingested_at, n AS video_rows,
  CASE WHEN views = 0 THEN 0.0 ELSE """ + half_even("likes + comments", "views", 5) + """ END
    AS engagement_rate,
  """ + half_even("7 * n", "greatest(days, 7)", 2) + """ AS videos_per_week
FROM (
  SELECT client_id, channel_id, ingested_at,
         CAST(coalesce(sum(like_count), 0) AS BIGINT) AS likes,
         CAST(coalesce(sum(comment_count), 0) AS BIGINT) AS comments,
         CAST(coalesce(sum(view_count), 0) AS BIGINT) AS views,
         count(*) AS n,
         coalesce(date_sub('day', min(video_published_at), max(video_published_at)), 0) AS days
  FROM fact_vid_full GROUP BY client_id, channel_id, ingested_at)""")

DAILY_CHANNEL_GROWTH_SQL = _q("""SELECT client_id, channel_id, day, subscriber_count, view_count,
  subscriber_count - lag(subscriber_count) OVER w AS delta_subscribers,
  view_count - lag(view_count) OVER w AS delta_views,
  CAST(day - lag(day) OVER w AS BIGINT) AS days_since
FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, channel_id, day
                               ORDER BY ingested_at DESC) AS rn
  FROM (SELECT *, CAST(ingested_at AS DATE) AS day FROM fact_ch)) d
WHERE rn = 1
WINDOW w AS (PARTITION BY client_id, channel_id ORDER BY day)""")

VIDEO_VIEW_GROWTH_SQL = _q("""SELECT client_id, channel_id, video_id, ingested_at, prev_at,
  view_count, prev_views, view_count - prev_views AS delta_views,
  CAST(view_count - prev_views AS DOUBLE)
    / (CAST(epoch_us(ingested_at) - epoch_us(prev_at) AS DOUBLE) / CAST(3600000000 AS DOUBLE))
    AS views_per_hour
FROM (
  SELECT *, lag(ingested_at) OVER w AS prev_at, lag(view_count) OVER w AS prev_views
  FROM fact_vid WINDOW w AS (PARTITION BY client_id, video_id ORDER BY ingested_at))
WHERE prev_at IS NOT NULL""")

NEW_VIDEO_ARRIVALS_SQL = _q("""SELECT client_name, video_id, channel_id,
  ingested_at AS first_seen_at, video_published_at, view_count AS first_views,
  CAST(epoch_us(ingested_at) - epoch_us(video_published_at) AS DOUBLE)
    / CAST(3600000000 AS DOUBLE) AS hours_to_detect
FROM (
  SELECT *, row_number() OVER (PARTITION BY client_name, video_id
                               ORDER BY ingested_at, src, channel_id) AS rn
  FROM canon_vid WHERE ingested_at IS NOT NULL)
WHERE rn = 1""")

CHANNEL_RANK_HISTORY_SQL = _q("""SELECT client_id, channel_id,
  list(ingested_at ORDER BY ingested_at NULLS FIRST) AS times,
  list(rank ORDER BY ingested_at NULLS FIRST) AS ranks,
  min(ingested_at) FILTER (WHERE rank = 1) AS first_rank1_at
FROM fact_ch GROUP BY client_id, channel_id""")

SUBSCRIBER_GAIN_FREQUENCY_SQL = _q("""WITH steps AS (
  SELECT client_id, channel_id, ingested_at, delta_subscribers AS d,
         count(CASE WHEN delta_subscribers > 0 THEN 1 END) OVER (
           PARTITION BY client_id, channel_id ORDER BY ingested_at) AS stretch
  FROM growth WHERE delta_subscribers IS NOT NULL AND ingested_at IS NOT NULL),
stalls AS (
  SELECT client_id, channel_id, max(n) AS longest FROM (
    SELECT client_id, channel_id, stretch, count(*) FILTER (WHERE d <= 0) AS n
    FROM steps GROUP BY client_id, channel_id, stretch) GROUP BY client_id, channel_id)
SELECT client_id, channel_id, count(*) AS changes, count(*) FILTER (WHERE d > 0) AS gains,
  count(*) FILTER (WHERE d < 0) AS losses, count(*) FILTER (WHERE d = 0) AS unchanged,
  CAST(count(*) FILTER (WHERE d > 0) AS DOUBLE) / count(*) AS gain_share,
  max(ingested_at) FILTER (WHERE d > 0) AS last_gain_at, any_value(longest) AS longest_stall
FROM steps JOIN stalls USING (client_id, channel_id) GROUP BY client_id, channel_id""")

CLIENT_ACTIVITY_SUMMARY_SQL = _q("""WITH gains AS (
  SELECT client_name, CAST(ingested_at AS DATE) AS day,
         view_count - lag(view_count) OVER (PARTITION BY client_name, video_id ORDER BY ingested_at) AS gain
  FROM silver_vid WHERE view_count IS NOT NULL AND ingested_at IS NOT NULL),
seen AS (
  SELECT client_name, CAST(ingested_at AS DATE) AS day, channel_id, NULL AS video_id, 0 AS gain
  FROM silver_ch WHERE ingested_at IS NOT NULL
  UNION ALL
  SELECT client_name, CAST(ingested_at AS DATE), NULL, video_id, 0 FROM silver_vid WHERE ingested_at IS NOT NULL
  UNION ALL
  SELECT client_name, day, NULL, NULL, coalesce(gain, 0) FROM gains)
SELECT client_name, day, count(DISTINCT channel_id) AS channels, count(DISTINCT video_id) AS videos,
  CAST(sum(gain) AS BIGINT) AS new_views
FROM seen GROUP BY client_name, day""")

TOP5_TENURE_SQL = _q("""WITH flagged AS (
  SELECT client_id, channel_id, ingested_at, coalesce(is_top5, false) AS f FROM fact_ch),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, channel_id ORDER BY ingested_at)
          - row_number() OVER (PARTITION BY client_id, channel_id, f ORDER BY ingested_at) AS g
  FROM flagged),
runs AS (
  SELECT client_id, channel_id, max(n) AS longest FROM (
    SELECT client_id, channel_id, g, count(*) AS n FROM islands WHERE f
    GROUP BY client_id, channel_id, g) GROUP BY client_id, channel_id)
SELECT t.client_id, t.channel_id, t.observations, t.top5_count,
  CAST(coalesce(r.longest, 0) AS BIGINT) AS longest_run, t.first_top5_at, t.last_top5_at
FROM (SELECT client_id, channel_id, count(*) AS observations, count(*) FILTER (WHERE f) AS top5_count,
             min(ingested_at) FILTER (WHERE f) AS first_top5_at,
             max(ingested_at) FILTER (WHERE f) AS last_top5_at
      FROM flagged GROUP BY client_id, channel_id) t
LEFT JOIN runs r USING (client_id, channel_id)""")

MEMBERSHIP_SPANS_SQL = _q("""SELECT s.client_name, s.channel_id, s.first_seen_at, s.last_seen_at,
  s.snapshots, s.last_seen_at = c.last_at AS still_watched
FROM (SELECT client_name, channel_id, min(ingested_at) AS first_seen_at,
             max(ingested_at) AS last_seen_at, count(DISTINCT ingested_at) AS snapshots
      FROM silver_ch WHERE ingested_at IS NOT NULL GROUP BY client_name, channel_id) s
JOIN (SELECT client_name, max(ingested_at) AS last_at FROM silver_ch
      WHERE ingested_at IS NOT NULL GROUP BY client_name) c USING (client_name)""")

SNAPSHOT_GAPS_SQL = _q("""SELECT s.client_name, s.channel_id, t.ingested_at AS missing_at
FROM (SELECT client_name, channel_id, min(ingested_at) AS lo, max(ingested_at) AS hi
      FROM silver_ch WHERE ingested_at IS NOT NULL GROUP BY client_name, channel_id) s
JOIN (SELECT DISTINCT client_name, ingested_at FROM silver_ch WHERE ingested_at IS NOT NULL) t
  ON t.client_name = s.client_name AND t.ingested_at > s.lo AND t.ingested_at < s.hi
WHERE NOT EXISTS (SELECT 1 FROM silver_ch x WHERE x.client_name = s.client_name
                  AND x.channel_id = s.channel_id AND x.ingested_at = t.ingested_at)""")

MONETIZATION_PROJECTION_SQL = _q("""WITH pts AS (
  SELECT channel_id, ingested_at, max(subscriber_count) AS y FROM silver_ch
  WHERE subscriber_count IS NOT NULL AND ingested_at IS NOT NULL GROUP BY channel_id, ingested_at),
timed AS (
  SELECT *, CAST(epoch_us(ingested_at) - min(epoch_us(ingested_at)) OVER (PARTITION BY channel_id)
                 AS DOUBLE) / CAST(86400000000 AS DOUBLE) AS t FROM pts),
fit AS (
  SELECT channel_id, count(*) AS points, arg_max(y, t) AS latest_subscribers, max(t) AS t_last,
         regr_slope(y, t) AS b, regr_intercept(y, t) AS a
  FROM timed GROUP BY channel_id HAVING count(*) >= 3)
SELECT channel_id, points, latest_subscribers, b AS slope_per_day,
  a + b * (t_last + 30.0) AS projected_subscribers,
  CASE WHEN latest_subscribers >= 1000 THEN 0.0
       WHEN b > 0 THEN (1000.0 - a - b * t_last) / b END AS days_to_threshold
FROM fit""")
