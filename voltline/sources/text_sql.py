"""Reference SQL (DuckDB dialect) for the text tape import, over the ``tape_text`` view.

Written independently of the Spark parser: the local date-time part is parsed
with ``try_strptime`` (which rejects impossible dates) and the zone offset is
subtracted as an interval.
"""

_TRIM = r"regexp_replace({c}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"
_INSTANT = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?$"


def _instant(col: str) -> str:
    s = _TRIM.format(c=col)

    def part(i: int) -> str:
        return f"regexp_extract({s}, '{_INSTANT}', {i})"

    local = (
        f"{part(1)} || ' ' || coalesce(nullif({part(2)}, ''), '00') || ':' || coalesce(nullif({part(3)}, ''), '00')"
        f" || ':' || coalesce(nullif({part(4)}, ''), '00') || '.' || rpad({part(5)}, 6, '0')"
    )
    zone = part(6)
    sign = f"CASE WHEN left({zone}, 1) = '-' THEN -1 ELSE 1 END"
    hours = f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE CAST(substr({zone}, 2, 2) AS INTEGER) END"
    minutes = (
        f"CASE WHEN length(replace({zone}, ':', '')) = 5 THEN CAST(right(replace({zone}, ':', ''), 2) AS INTEGER) ELSE 0 END"
    )
    return (
        f"CASE WHEN regexp_full_match({s}, '{_INSTANT}') THEN "
        f"(try_strptime({local}, '%Y-%m-%d %H:%M:%S.%f') - to_minutes(({sign}) * ({hours} * 60 + {minutes})))::TIMESTAMP "
        f"AT TIME ZONE 'UTC' END"
    )


def _number(col: str) -> str:
    s = _TRIM.format(c=col)
    return (
        f"CASE WHEN regexp_full_match({s}, '^[+-]?\\d+(\\.\\d+)?([eE][+-]?\\d+)?$') THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({s}), '^[+]?(inf|infinity)$') THEN 'inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({s}), '^-(inf|infinity)$') THEN '-inf'::DOUBLE END"
    )


IMPORT_TRADE_TEXT_SQL = f"""
SELECT line_id, file_name, {_instant('datetime_begin')} AS datetime_begin, {_instant('trade_exec_time')} AS trade_exec_time,
       prod, {_number('price')} AS price, {_number('qt')} AS qt
FROM tape_text
"""
