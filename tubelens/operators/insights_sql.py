"""Reference SQL (DuckDB dialect) for suggestions, first days, title words, saved views and the run audit."""

from __future__ import annotations

from tubelens.operators.history_sql import GOLD_CTES, SILVER_CTES, instant
from tubelens.operators.serving_sql import SERVING_CTES

CHANNEL_SUGGESTIONS_SQL = f"""WITH {SILVER_CTES},
watched AS (SELECT DISTINCT client_name, channel_id FROM silver_ch
            WHERE ingested_at = (SELECT max(ingested_at) FROM silver_ch)),
shared AS (SELECT a.client_name AS client, b.client_name AS other, count(*) AS n
           FROM watched a JOIN watched b USING (channel_id) WHERE a.client_name != b.client_name GROUP BY ALL),
scored AS (SELECT s.client AS client_name, w.channel_id, CAST(sum(s.n) AS BIGINT) AS score
           FROM shared s JOIN watched w ON w.client_name = s.other
           WHERE NOT EXISTS (SELECT 1 FROM watched o WHERE o.client_name = s.client AND o.channel_id = w.channel_id)
           GROUP BY ALL)
SELECT client_name, row_number() OVER (PARTITION BY client_name ORDER BY score DESC, channel_id) AS place, channel_id, score,
       (SELECT count(*) FROM watched w WHERE w.channel_id = scored.channel_id) AS watchers
FROM scored QUALIFY place <= 5"""

FIRST_DAY_PERFORMANCE_SQL = f"""WITH {GOLD_CTES},
day_rows AS (SELECT f.*, row_number() OVER (PARTITION BY f.client_id, f.channel_id, f.video_id
                                            ORDER BY f.ingested_at, f.view_count DESC) AS n
             FROM fact_vid f JOIN dim_video_t d USING (video_id)
             WHERE f.view_count IS NOT NULL AND f.ingested_at >= d.video_published_at + INTERVAL 24 HOUR
               AND f.ingested_at < d.video_published_at + INTERVAL 48 HOUR),
firsts AS (SELECT * FROM day_rows WHERE n = 1),
usual AS (SELECT a.client_id, a.channel_id, a.video_id, median(b.view_count) AS usual_views
          FROM firsts a LEFT JOIN firsts b ON a.client_id IS NOT DISTINCT FROM b.client_id
            AND a.channel_id = b.channel_id AND a.video_id != b.video_id GROUP BY ALL)
SELECT f.client_id, f.channel_id, f.video_id, f.ingested_at AS observed_at, f.view_count AS first_day_views, u.usual_views,
       CASE WHEN u.usual_views != 0 THEN f.view_count / u.usual_views END AS ratio
FROM firsts f JOIN usual u ON f.client_id IS NOT DISTINCT FROM u.client_id AND f.channel_id = u.channel_id
  AND f.video_id = u.video_id"""

TITLE_WORD_LIFT_SQL = f"""WITH {GOLD_CTES},
latest AS (SELECT f.* FROM fact_vid f WHERE f.view_count IS NOT NULL
           AND f.ingested_at = (SELECT max(ingested_at) FROM fact_ch)),
usual AS (SELECT client_id, channel_id, median(view_count) AS usual FROM latest GROUP BY ALL),
words AS (SELECT l.channel_id, l.view_count / u.usual AS lift,
                 unnest(list_distinct(regexp_extract_all(lower(d.video_title), '[\\p{{L}}\\p{{M}}\\p{{N}}]+'))) AS word
          FROM latest l JOIN usual u ON l.client_id IS NOT DISTINCT FROM u.client_id AND l.channel_id = u.channel_id
          JOIN dim_video_t d ON d.video_id = l.video_id WHERE u.usual != 0)
SELECT word, count(*) AS videos, count(DISTINCT channel_id) AS channels, median(lift) AS median_lift
FROM words GROUP BY word"""

SAVED_VIEW_COMPARISON_SQL = f"""WITH {SERVING_CTES},
own AS (SELECT v.*, d.client_id FROM saved_views v JOIN dim_client_t d USING (client_name)),
picked AS (SELECT DISTINCT o.view_id, o.client_id, c.channel_id FROM own o
           JOIN cs c ON c.client_id = o.client_id AND list_contains(o.channel_ids, c.channel_id)),
lit AS (SELECT o.view_id, o.client_id, coalesce(c.channel_id, f.channel_id) AS channel_id
        FROM own o JOIN focus f USING (client_id)
        LEFT JOIN cs c ON c.client_id = o.client_id AND c.channel_id = o.focus_channel_id
        WHERE (SELECT count(*) FROM picked p WHERE p.view_id = o.view_id) <= 10),
compared AS (SELECT p.* FROM picked p JOIN lit USING (view_id) UNION SELECT * FROM lit)
SELECT x.view_id, x.client_id, x.channel_id, c.channel_title, x.channel_id = l.channel_id AS is_focus,
       NOT EXISTS (SELECT 1 FROM picked p WHERE p.view_id = x.view_id AND p.channel_id = x.channel_id) AS was_added,
       c.position, c.subscriber_count, c.engagement_rate, c.videos_per_week
FROM compared x JOIN lit l USING (view_id) JOIN cs c ON c.client_id = x.client_id AND c.channel_id = x.channel_id"""

_TIMES = " UNION ".join(f"SELECT {instant('ingested_at')} AS moment FROM {table}" for table in (
    "run_history", "call_envelopes", "channel_snapshots", "video_snapshots"))


def _per_run(columns: str, source: str) -> str:
    return f"(SELECT {instant('ingested_at')} AS moment, {columns} FROM {source} GROUP BY 1)"


RUN_AUDIT_SQL = f"""WITH times AS ({_TIMES}),
runs AS (SELECT t.moment AS ingested_at, coalesce(r.n, 0) AS records, CAST(r.reported AS BIGINT) AS reported_channels,
                coalesce(e.n, 0) AS calls, coalesce(c.n, 0) AS landed_channels, coalesce(v.n, 0) AS landed_videos
         FROM times t
         LEFT JOIN {_per_run('count(*) AS n, sum(successful_channels) AS reported', 'run_history')} r USING (moment)
         LEFT JOIN {_per_run('count(*) AS n', '(SELECT DISTINCT * FROM call_envelopes)')} e USING (moment)
         LEFT JOIN {_per_run('count(DISTINCT (client_name, channel_handle)) AS n', 'channel_snapshots')} c USING (moment)
         LEFT JOIN {_per_run('count(DISTINCT (client_name, channel_handle, video_id)) AS n', 'video_snapshots')} v USING (moment)
         WHERE t.moment IS NOT NULL)
SELECT *, CASE WHEN records = 0 AND landed_channels = 0 THEN 'pending' WHEN records = 0 THEN 'unrecorded'
               WHEN landed_channels = 0 THEN 'empty' WHEN landed_channels < reported_channels THEN 'short'
               ELSE 'complete' END AS state
FROM runs"""
