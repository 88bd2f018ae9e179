"""Shared common table expressions and SQL helpers for the named queries.

The SQL targets DuckDB, reads the source feeds as views and holds times as epoch seconds in ``t``.
"""

_HAS_VALID_TIME = "event_time BETWEEN 0 AND 4102444799"

ITEM_EVENTS = (
    f"actions AS (SELECT *, event_time AS t FROM item_events WHERE {_HAS_VALID_TIME})"
)
PAGE_VIEWS = (
    f"{ITEM_EVENTS}, page_views AS (SELECT * FROM actions WHERE behavior = 'pv')"
)

LOGINS = f"""
logins AS (SELECT *, event_time AS t FROM login_events WHERE {_HAS_VALID_TIME} AND user_id IS NOT NULL),
failures AS (SELECT * FROM logins WHERE status = 'error')"""

ORDER_EVENTS = f"""
steps AS (SELECT *, event_time AS t FROM order_events WHERE {_HAS_VALID_TIME} AND order_id IS NOT NULL)"""

REQUESTS = r"""
log_lines AS (
    SELECT seq, raw_line, tokens[1] AS ip, tokens[2] AS user_id, tokens[6] AS method,
        tokens[7] AS url,
        CASE WHEN regexp_full_match(tokens[4], '\d\d/\d\d/\d{4}:([01]\d|2[0-3])(:[0-5]\d){2}')
            THEN epoch(try_strptime(tokens[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT END AS t,
        CASE WHEN raw_line = '' THEN 'blank'
            WHEN len(tokens) < 7 THEN 'too_short'
            WHEN t IS NULL OR t NOT BETWEEN 0 AND 4102444799 THEN 'bad_time'
            WHEN url = '' THEN 'empty_url' END AS reason
    FROM (SELECT *, string_split(raw_line, ' ') AS tokens FROM access_lines)),
requests AS (SELECT * FROM log_lines WHERE reason IS NULL),
gets AS (SELECT * FROM requests WHERE method = 'GET')"""


def _parse_integer(field_index: int, sql_type: str) -> str:
    is_integer = f"regexp_full_match(fields[{field_index}], '[+-]?[0-9]+')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast(fields[{field_index}] AS {sql_type}) END"
    )


_ITEM_FIELDS = f"""
    {_parse_integer(1, "BIGINT")} AS user_id, {_parse_integer(2, "BIGINT")} AS item_id,
    {_parse_integer(3, "INT")} AS category_id, fields[4] AS behavior, {_parse_integer(5, "BIGINT")} AS t,
    CASE WHEN raw_line = '' THEN 'blank'
        WHEN len(fields) < 5 THEN 'too_short'
        WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL THEN 'bad_id'
        WHEN t IS NULL OR t NOT BETWEEN 0 AND 4102444799 THEN 'bad_time' END AS reason"""

FILE_EVENTS = f"""
file_lines AS (
    SELECT seq, raw_line, {_ITEM_FIELDS}
    FROM (SELECT *, string_split(raw_line, ',') AS fields FROM item_lines)),
file_actions AS (SELECT * FROM file_lines WHERE reason IS NULL),
file_views AS (SELECT * FROM file_actions WHERE behavior = 'pv')"""

TOPIC_EVENTS = rf"""
topic_lines AS (
    SELECT DISTINCT partition_no, record_offset, try(decode(record_value)) AS raw_line
    FROM item_topic),
topic_fields AS (
    SELECT *, [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        FOR field IN string_split(raw_line, ',')] AS fields
    FROM topic_lines),
topic_actions AS (
    SELECT * FROM (SELECT partition_no, record_offset, {_ITEM_FIELDS} FROM topic_fields)
    WHERE reason IS NULL),
topic_views AS (SELECT * FROM topic_actions WHERE behavior = 'pv')"""


def timestamp(epoch_seconds: str) -> str:
    """Build SQL that converts an epoch-seconds expression to a UTC timestamp."""
    return f"make_timestamp(({epoch_seconds})::BIGINT * 1000000)"


def day(epoch_seconds: str) -> str:
    """Build SQL that converts an epoch-seconds expression to a UTC date."""
    return f"{timestamp(epoch_seconds)}::DATE"


def explode_windows(source: str, size: int, slide: int) -> str:
    """Build SQL that explodes each ``source`` row into its windows, adding ``window_end``."""
    return f"""(
        SELECT *, {timestamp(f"(t // {slide} + ahead) * {slide}")} AS window_end
        FROM (SELECT *, unnest(generate_series(1, {size // slide})) AS ahead FROM {source}))"""


def window_counts(source: str, key: str, size: int, slide: int) -> str:
    """Build SQL that counts ``source`` rows per window and non-null key."""
    return f"""
    SELECT window_end, {key}, count(*) AS view_count FROM {explode_windows(source, size, slide)}
    WHERE {key} IS NOT NULL GROUP BY ALL"""


def rank(partition_by: str, order_by: str) -> str:
    """Build SQL for a 1-based row number within each partition, aliased as ``rank``."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT AS rank"


def top_n_per_window(source: str, key: str, size: int, slide: int, n: int) -> str:
    """Build SQL that selects the ``n`` most frequent keys of ``source`` per window."""
    return f"""
    SELECT window_end, {rank("window_end", f"view_count DESC, {key}")}, {key}, view_count
    FROM ({window_counts(source, key, size, slide)}) QUALIFY rank <= {n}"""
