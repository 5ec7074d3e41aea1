"""Reference SQL (DuckDB dialect) for the like analytics jobs.

Each constant states, over the source tables registered as views under their
own names, what the job of the same name returns. Reports look back from
2024-04-01 00:00:00 UTC.
"""

_AS_OF = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"

_ACCEPTED = """
    SELECT DISTINCT event_id, track_id, created_at FROM like_events
    WHERE track_id IN (SELECT id FROM cat_track)
"""

LIKE_LOG_APPEND_SQL = f"SELECT event_id AS id, track_id, created_at FROM ({_ACCEPTED})"

LIKE_REJECTS_SQL = """
    SELECT DISTINCT event_id, track_id, created_at,
           CASE WHEN track_id IS NULL THEN 'missing_track'
                WHEN track_id <= 0 THEN 'invalid_track'
                ELSE 'unknown_track' END AS reason
    FROM like_events
    WHERE track_id IS NULL OR track_id <= 0 OR track_id NOT IN (SELECT id FROM cat_track)
"""

LIKE_COUNTER_UPDATE_SQL = f"""
    WITH p AS (SELECT track_id, count(*) AS n, max(created_at) AS last_like
               FROM ({_ACCEPTED}) GROUP BY track_id)
    SELECT coalesce(c.track_id, p.track_id) AS track_id,
           coalesce(c.like_count, 0) + coalesce(p.n, 0) AS like_count,
           coalesce(p.last_like, c.updated_at) AS updated_at
    FROM cat_like_counter c FULL OUTER JOIN p ON c.track_id = p.track_id
"""

LIKE_RUNNING_COUNTS_SQL = f"""
    SELECT a.event_id, a.track_id, a.created_at,
           coalesce(c.like_count, 0)
             + row_number() OVER (PARTITION BY a.track_id ORDER BY a.created_at, a.event_id) AS like_count
    FROM ({_ACCEPTED}) a LEFT JOIN cat_like_counter c ON c.track_id = a.track_id
"""

LIKE_COUNTS_SQL = """
    SELECT t.id AS track_id, coalesce(c.like_count, 0) AS like_count
    FROM cat_track t LEFT JOIN cat_like_counter c ON c.track_id = t.id
"""


def top_liked_sql(window_minutes: int, limit: int, as_of: str = _AS_OF) -> str:
    """Top tracks by distinct likes in [as_of - window, as_of]; `as_of` is an SQL expression."""
    return f"""
    WITH w AS (SELECT track_id, count(DISTINCT event_id) AS inc_count FROM like_events
               WHERE created_at >= {as_of} - INTERVAL {window_minutes} MINUTE
                 AND created_at <= {as_of}
                 AND track_id IN (SELECT id FROM cat_track)
               GROUP BY track_id),
    top AS (SELECT track_id, inc_count,
                   row_number() OVER (ORDER BY inc_count DESC, track_id) AS rank
            FROM w QUALIFY rank <= {limit}),
    names AS (SELECT DISTINCT ta.track_id, ar.name FROM cat_track_artist ta
              JOIN cat_artist ar ON ar.id = ta.artist_id
              WHERE ta.track_id IN (SELECT track_id FROM top)),
    agg AS (SELECT track_id,
                   string_agg(name, ', ' ORDER BY lower(strip_accents(name)), name) AS artist_names
            FROM names GROUP BY track_id)
    SELECT CAST(top.rank AS INTEGER) AS rank, top.track_id, top.inc_count, t.title, agg.artist_names
    FROM top JOIN cat_track t ON t.id = top.track_id LEFT JOIN agg ON agg.track_id = top.track_id
    """


TOP_LIKED_HOUR_SQL = top_liked_sql(60, 10)
TOP_LIKED_DAY_SQL = top_liked_sql(1440, 200)

TOP_LIKED_DAILY_REPLAY_SQL = """
    WITH inst AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-02 00:00:00+00',
                                                TIMESTAMPTZ '2024-04-01 00:00:00+00',
                                                INTERVAL 1 DAY)) AS as_of),
    c AS (SELECT i.as_of, e.track_id, count(DISTINCT e.event_id) AS inc_count
          FROM inst i JOIN like_events e
            ON e.created_at >= i.as_of - INTERVAL 1440 MINUTE AND e.created_at <= i.as_of
          WHERE e.track_id IN (SELECT id FROM cat_track)
          GROUP BY i.as_of, e.track_id)
    SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of ORDER BY inc_count DESC, track_id) AS INTEGER)
               AS rank,
           track_id, inc_count
    FROM c QUALIFY rank <= 10
"""

ARTIST_LIKES_WINDOW_SQL = f"""
    WITH w AS (SELECT DISTINCT event_id, track_id FROM like_events
               WHERE created_at >= {_AS_OF} - INTERVAL 1440 MINUTE AND created_at <= {_AS_OF}
                 AND track_id IN (SELECT id FROM cat_track)),
    a AS (SELECT ta.artist_id, count(*) AS likes
          FROM w JOIN (SELECT DISTINCT track_id, artist_id FROM cat_track_artist) ta ON ta.track_id = w.track_id
          GROUP BY ta.artist_id)
    SELECT CAST(row_number() OVER (ORDER BY a.likes DESC, a.artist_id) AS INTEGER) AS rank,
           a.artist_id, ar.name AS artist_name, a.likes
    FROM a JOIN cat_artist ar ON ar.id = a.artist_id
    QUALIFY rank <= 10
"""

MOST_LIKED_TRACKS_SQL = f"""
    WITH p AS (SELECT track_id, count(*) AS n FROM ({_ACCEPTED}) GROUP BY track_id),
    c AS (SELECT coalesce(c.track_id, p.track_id) AS track_id,
                 coalesce(c.like_count, 0) + coalesce(p.n, 0) AS like_count
          FROM cat_like_counter c FULL OUTER JOIN p ON c.track_id = p.track_id
          WHERE coalesce(c.track_id, p.track_id) IN (SELECT id FROM cat_track)),
    top AS (SELECT track_id, like_count, row_number() OVER (ORDER BY like_count DESC, track_id) AS rank
            FROM c QUALIFY rank <= 10),
    names AS (SELECT DISTINCT ta.track_id, ar.name FROM cat_track_artist ta
              JOIN cat_artist ar ON ar.id = ta.artist_id
              WHERE ta.track_id IN (SELECT track_id FROM top)),
    agg AS (SELECT track_id,
                   string_agg(name, ', ' ORDER BY lower(strip_accents(name)), name) AS artist_names
            FROM names GROUP BY track_id)
    SELECT CAST(top.rank AS INTEGER) AS rank, top.track_id, top.like_count, t.title, agg.artist_names
    FROM top JOIN cat_track t ON t.id = top.track_id LEFT JOIN agg ON agg.track_id = top.track_id
"""

STORED_TOP_LIKED_SQL = """
    WITH w AS (SELECT track_id, count(DISTINCT id) AS inc_count FROM stored_like_event
               WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-20 09:00:00+00' AND TIMESTAMPTZ '2024-03-20 21:00:00+00'
                 AND track_id IN (SELECT id FROM cat_track)
               GROUP BY track_id),
    top AS (SELECT *, row_number() OVER (ORDER BY inc_count DESC, track_id) AS rank FROM w QUALIFY rank <= 50),
    names AS (SELECT DISTINCT ta.track_id, ar.name FROM cat_track_artist ta JOIN cat_artist ar ON ar.id = ta.artist_id
              WHERE ta.track_id IN (SELECT track_id FROM top)),
    agg AS (SELECT track_id, string_agg(name, ', ' ORDER BY lower(strip_accents(name)), name) AS artist_names
            FROM names GROUP BY track_id)
    SELECT CAST(top.rank AS INTEGER) AS rank, top.track_id, top.inc_count, t.title, agg.artist_names
    FROM top JOIN cat_track t ON t.id = top.track_id LEFT JOIN agg ON agg.track_id = top.track_id
"""

LIKE_COUNTER_AUDIT_SQL = """
    WITH parts AS (SELECT track_id, like_count AS previous_count, 0 AS stored_count, 0 AS log_likes FROM cat_like_counter
                   UNION ALL SELECT track_id, 0, like_count, 0 FROM stored_like_counter
                   UNION ALL SELECT track_id, 0, 0, count(DISTINCT id) FROM stored_like_event GROUP BY track_id)
    SELECT track_id, CAST(sum(previous_count) AS BIGINT) AS previous_count, CAST(sum(stored_count) AS BIGINT) AS stored_count,
           CAST(sum(log_likes) AS BIGINT) AS log_likes,
           CAST(sum(stored_count) - sum(previous_count) - sum(log_likes) AS BIGINT) AS difference
    FROM parts GROUP BY track_id HAVING difference <> 0
"""

ARTIST_LIKES_DAILY_REPLAY_SQL = """
    WITH days AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-02 00:00:00+00',
                                                TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 1 DAY)) AS as_of),
    likes AS (SELECT DISTINCT event_id, track_id, created_at FROM like_events WHERE track_id IN (SELECT id FROM cat_track)),
    c AS (SELECT d.as_of, ta.artist_id, count(*) AS likes
          FROM days d JOIN likes l ON l.created_at BETWEEN d.as_of - INTERVAL 1440 MINUTE AND d.as_of
          JOIN (SELECT DISTINCT track_id, artist_id FROM cat_track_artist) ta ON ta.track_id = l.track_id
          GROUP BY d.as_of, ta.artist_id),
    r AS (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY likes DESC, artist_id) AS rank FROM c QUALIFY rank <= 10)
    SELECT r.as_of, CAST(r.rank AS INTEGER) AS rank, r.artist_id, a.name AS artist_name, r.likes
    FROM r JOIN cat_artist a ON a.id = r.artist_id
"""

DAILY_CHART_CORRECTIONS_SQL = """
    WITH days AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-02 00:00:00+00',
                                                TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 1 DAY)) AS as_of),
    likes AS (SELECT DISTINCT d.as_of, l.event_id, l.track_id, l.received_at <= d.as_of AS known
              FROM days d JOIN like_events l ON l.created_at BETWEEN d.as_of - INTERVAL 1440 MINUTE AND d.as_of
              WHERE l.track_id IN (SELECT id FROM cat_track)),
    f AS (SELECT as_of, track_id, count(*) AS n, row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, track_id) AS r
          FROM likes GROUP BY as_of, track_id QUALIFY r <= 10),
    p AS (SELECT as_of, track_id, count(*) AS n, row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, track_id) AS r
          FROM likes WHERE known GROUP BY as_of, track_id QUALIFY r <= 10)
    SELECT as_of, track_id, CAST(p.r AS INTEGER) AS published_rank, p.n AS published_count,
           CAST(f.r AS INTEGER) AS final_rank, f.n AS final_count
    FROM p FULL JOIN f USING (as_of, track_id) WHERE p.r IS DISTINCT FROM f.r
"""

TRACK_LISTENERS_SQL = f"""
    WITH l AS (SELECT a.track_id, a.event_id, w.listener_id,
                      count(*) OVER (PARTITION BY a.track_id, w.listener_id) AS mine
               FROM ({_ACCEPTED}) a LEFT JOIN like_listener w ON w.event_id = a.event_id)
    SELECT track_id, count(*) AS likes, count(DISTINCT listener_id) AS listeners,
           count(listener_id) - count(DISTINCT listener_id) AS repeat_likes,
           count(*) - count(listener_id) AS anonymous_likes,
           coalesce(max(mine) FILTER (WHERE listener_id IS NOT NULL), 0) AS top_listener_likes
    FROM l GROUP BY track_id
"""
