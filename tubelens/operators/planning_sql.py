"""Reference SQL (DuckDB dialect) for the planning reports."""

from __future__ import annotations

from tubelens.operators.history_sql import SILVER_CTES
from tubelens.operators.serving_sql import SERVING_CTES

LARGEST_CHANNELS_SQL = f"""WITH {SERVING_CTES},
days AS (SELECT CAST(ingested_at AS DATE) AS day, * FROM fact_ch WHERE ingested_at IS NOT NULL AND subscriber_count IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY CAST(ingested_at AS DATE), channel_id ORDER BY ingested_at DESC) = 1),
placed AS (SELECT f.day, f.channel_id, d.channel_title, d.channel_country,
                  row_number() OVER (PARTITION BY day ORDER BY subscriber_count DESC, view_count DESC NULLS LAST, channel_id) AS place,
                  row_number() OVER (PARTITION BY day, d.channel_country
                                     ORDER BY subscriber_count DESC, view_count DESC NULLS LAST, channel_id) AS country_place,
                  f.subscriber_count, f.view_count, f.video_count
           FROM days f LEFT JOIN dim_channel_t d USING (channel_id))
SELECT day, channel_id, channel_title, channel_country, place, country_place, lag(place) OVER w AS prev_place, subscriber_count,
       subscriber_count - lag(subscriber_count) OVER w AS subscribers_gained, view_count, video_count
FROM placed WINDOW w AS (PARTITION BY channel_id ORDER BY day)"""

MODEL_CHANNEL_PLAYBOOK_SQL = f"""WITH {SERVING_CTES},
roles AS (SELECT c.*, CASE WHEN c.channel_id = f.channel_id THEN 'own' ELSE 'model' END AS role
          FROM cs c JOIN focus f USING (client_id)),
chosen AS (SELECT * FROM roles WHERE role = 'own' OR rank IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY client_id, role ORDER BY rank) = 1),
shown AS (SELECT c.client_id, c.role, f.view_count, d.video_duration_seconds AS seconds,
                 isodow(d.video_published_at) AS weekday, hour(d.video_published_at) AS hour
          FROM chosen c JOIN fact_vid f ON f.client_id = c.client_id AND f.channel_id = c.channel_id
          LEFT JOIN dim_video_t d ON d.video_id = f.video_id
          WHERE f.ingested_at = (SELECT max(ingested_at) FROM fact_ch)),
weekdays AS (SELECT client_id, role, weekday FROM shown WHERE weekday IS NOT NULL GROUP BY client_id, role, weekday
             QUALIFY row_number() OVER (PARTITION BY client_id, role ORDER BY count(*) DESC, weekday) = 1),
hours AS (SELECT client_id, role, hour FROM shown WHERE hour IS NOT NULL GROUP BY client_id, role, hour
          QUALIFY row_number() OVER (PARTITION BY client_id, role ORDER BY count(*) DESC, hour) = 1),
habits AS (SELECT client_id, role, count(*) AS videos, median(seconds) AS seconds, median(view_count) AS views FROM shown GROUP BY ALL)
SELECT c.client_id, c.role, c.channel_id, c.subscriber_count, c.engagement_rate, c.videos_per_week, coalesce(h.videos, 0) AS videos,
       h.seconds AS median_seconds, h.views AS median_views, w.weekday AS top_weekday, o.hour AS top_hour
FROM chosen c LEFT JOIN habits h USING (client_id, role) LEFT JOIN weekdays w USING (client_id, role)
LEFT JOIN hours o USING (client_id, role)"""

COLLECTION_PLAN_SQL = f"""WITH {SILVER_CTES},
listed AS (SELECT cliente, unnest(canais) AS handle FROM active_watchlists),
slugs AS (SELECT cliente, lower(regexp_replace(handle, '^@+', '')) AS slug FROM listed),
asked AS (SELECT slug, count(DISTINCT cliente) AS watchers, count(*) AS listings FROM slugs WHERE slug != '' GROUP BY slug),
known AS (SELECT lower(regexp_replace(channel_handle, '^@+', '')) AS slug, video_count FROM silver_ch WHERE video_count IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(channel_handle, '^@+', ''))
                                     ORDER BY ingested_at DESC NULLS LAST, video_count DESC) = 1),
costs AS (SELECT a.*, k.video_count, CASE WHEN video_count IS NULL OR video_count > 50 THEN 5 WHEN video_count >= 1 THEN 3 ELSE 2 END AS calls
          FROM asked a LEFT JOIN known k USING (slug))
SELECT slug, watchers, listings, video_count, calls, calls * (listings - 1) AS saved_calls,
       row_number() OVER w AS place, CAST(sum(calls) OVER w AS BIGINT) AS calls_so_far
FROM costs WINDOW w AS (ORDER BY watchers DESC, slug ROWS UNBOUNDED PRECEDING)"""
