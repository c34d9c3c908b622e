"""Reference SQL (DuckDB dialect) for renamed clients, whole watchlists and the weekly digest."""

from __future__ import annotations

from tubelens.operators.history_sql import SILVER_CTES

_RENAME_CTES = f"""{SILVER_CTES},
seen AS (SELECT * FROM silver_ch WHERE ingested_at IS NOT NULL),
life AS (SELECT client_name, min(ingested_at) AS first_at, max(ingested_at) AS last_at FROM seen GROUP BY 1),
first_list AS (SELECT DISTINCT client_name, first_at, channel_id FROM seen JOIN life USING (client_name) WHERE ingested_at = first_at),
last_list AS (SELECT DISTINCT client_name, last_at, channel_id FROM seen JOIN life USING (client_name) WHERE ingested_at = last_at),
pairs AS (SELECT a.client_name, b.client_name AS next_name, b.first_at AS renamed_at, count(*) AS shared
          FROM last_list a JOIN first_list b ON a.channel_id = b.channel_id AND b.first_at > a.last_at GROUP BY ALL),
steps AS (SELECT * FROM pairs p
          WHERE 2 * shared > (SELECT count(*) FROM last_list l WHERE l.client_name = p.client_name)
          QUALIFY row_number() OVER (PARTITION BY client_name ORDER BY renamed_at, shared DESC, next_name) = 1),
walk AS (SELECT client_name, client_name AS name, 0 AS distance FROM life
         UNION ALL SELECT w.client_name, s.next_name, w.distance + 1 FROM walk w JOIN steps s ON s.client_name = w.name),
renames AS (SELECT l.client_name, s.next_name, s.renamed_at,
                   (SELECT arg_max(name, distance) FROM walk w WHERE w.client_name = l.client_name) AS current_name
            FROM life l LEFT JOIN steps s USING (client_name))"""

CLIENT_RENAMES_SQL = f"""WITH RECURSIVE {_RENAME_CTES}
SELECT * FROM renames"""

_WHOLE_CTES = f"""{_RENAME_CTES},
named AS (SELECT r.current_name, s.* FROM seen s JOIN renames r USING (client_name)
          QUALIFY row_number() OVER (PARTITION BY r.current_name, s.channel_id, s.ingested_at ORDER BY s.client_name DESC) = 1),
placed AS (SELECT *, CASE WHEN subscriber_count IS NOT NULL THEN row_number() OVER (
             PARTITION BY current_name, ingested_at ORDER BY subscriber_count DESC NULLS LAST, src, channel_id) END AS rank FROM named),
before AS (SELECT *, rank <= 5 AS is_top5, lag(subscriber_count) OVER w AS subs0, lag(view_count) OVER w AS views0,
                  lag(rank) OVER w AS rank0, lag(rank <= 5) OVER w AS top0
           FROM placed WINDOW w AS (PARTITION BY current_name, channel_id ORDER BY ingested_at)),
whole AS (SELECT current_name AS client_name, channel_id, ingested_at, is_owner, subscriber_count, view_count, rank, is_top5,
                 subscriber_count - subs0 AS delta_subscribers, view_count - views0 AS delta_views, rank0 - rank AS rank_delta,
                 CASE WHEN rank0 IS NULL THEN 'novo' WHEN rank IS NULL THEN NULL WHEN rank < rank0 THEN 'subiu'
                      WHEN rank > rank0 THEN 'desceu' ELSE 'estavel' END AS movement,
                 CASE WHEN top0 IS NULL THEN 'novo' WHEN is_top5 IS NULL THEN NULL WHEN is_top5 AND top0 THEN 'permaneceu'
                      WHEN is_top5 THEN 'entrou' WHEN top0 THEN 'saiu' ELSE 'fora' END AS status_top5
          FROM before)"""

WHOLE_WATCHLISTS_SQL = f"""WITH RECURSIVE {_WHOLE_CTES}
SELECT * FROM whole"""

CLIENT_DIGEST_SQL = f"""WITH RECURSIVE {_WHOLE_CTES},
ends AS (SELECT client_name, max(ingested_at) AS snapshot_at FROM whole GROUP BY 1),
starts AS (SELECT * FROM whole JOIN ends USING (client_name)
           QUALIFY row_number() OVER (PARTITION BY client_name, channel_id ORDER BY
             CASE WHEN ingested_at <= snapshot_at - INTERVAL 7 DAY THEN ingested_at END DESC NULLS LAST, ingested_at) = 1),
week AS (SELECT w.client_name, e.snapshot_at, w.channel_id, w.is_owner, w.rank, s.rank AS start_rank,
                w.subscriber_count - s.subscriber_count AS gain
         FROM whole w JOIN ends e ON w.client_name = e.client_name AND w.ingested_at = e.snapshot_at
         JOIN starts s ON s.client_name = w.client_name AND s.channel_id = w.channel_id),
own AS (SELECT * FROM week QUALIFY row_number() OVER (PARTITION BY client_name ORDER BY
          coalesce(is_owner, false) DESC, rank NULLS LAST, channel_id) = 1),
fastest AS (SELECT * FROM week WHERE gain IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY client_name ORDER BY gain DESC, channel_id) = 1),
new AS (SELECT w.client_name, v.video_id, max(v.view_count) AS views
        FROM week w JOIN silver_vid v ON v.channel_id = w.channel_id AND v.ingested_at = w.snapshot_at
        WHERE v.video_published_at > w.snapshot_at - INTERVAL 7 DAY AND v.video_published_at <= w.snapshot_at GROUP BY ALL),
top AS (SELECT * FROM new WHERE views IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY client_name ORDER BY views DESC, video_id) = 1)
SELECT o.client_name, o.snapshot_at, o.channel_id, o.rank, o.start_rank, o.gain, f.channel_id AS fastest_channel_id,
       f.gain AS fastest_gain, (SELECT count(*) FROM new n WHERE n.client_name = o.client_name) AS new_videos,
       t.video_id AS top_video_id, t.views AS top_views
FROM own o LEFT JOIN fastest f USING (client_name) LEFT JOIN top t USING (client_name)"""
