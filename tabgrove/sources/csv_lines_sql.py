"""DuckDB SQL to deduplicate raw CSV lines, split them into fields and parse them."""

from tabgrove.sources.csv_lines import PASSENGER_FEED, RETAIL_FEED, Feed

_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""
NUMBER_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
}


def _build_split_lines_sql(table: str) -> str:
    return f"""
    SELECT *, CASE WHEN line <> '' AND regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
        if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)
    ] END AS fields
    FROM (SELECT DISTINCT *, if(ends_with(raw_line, chr(13)), raw_line[:-2], raw_line) AS line FROM {table})
    """


def _build_parsed_lines_sql(split_lines_sql: str, feed: Feed) -> str:
    train_schema = feed.layout("train")
    test_schema = feed.layout("test")
    text_exprs = []
    cast_exprs = []
    bad_number_checks = []
    for name, dtype, _ in train_schema.fields:
        test_field_expr = (
            f"fields[{test_schema.names.index(name) + 1}]"
            if name in test_schema.names
            else "NULL"
        )
        field_expr = f"if(split = 'train', fields[{train_schema.names.index(name) + 1}], {test_field_expr})"
        text_exprs.append(f"nullif(nullif({field_expr}, ''), 'NA') AS text_{name}")
        cast_exprs.append(f"try_cast(text_{name} AS {dtype}) AS {name}")
        if dtype != "string":
            is_valid_number = f"regexp_full_match(text_{name}, '{NUMBER_PATTERNS[dtype]}') AND isfinite({name}::DOUBLE)"
            bad_number_checks.append(
                f"(text_{name} IS NOT NULL AND ({is_valid_number}) IS NOT TRUE)"
            )
    return f"""
    WITH texts AS (SELECT *, {", ".join(text_exprs)} FROM ({split_lines_sql})),
    typed AS (SELECT *, {", ".join(cast_exprs)} FROM texts)
    SELECT line_id, file_name, split, exported_at,
        CASE WHEN coalesce(line, '') = '' THEN 'blank'
             WHEN fields IS NULL THEN 'bad_quotes'
             WHEN fields[1] = '{train_schema.headings[0]}' THEN 'header'
             WHEN len(fields) <> if(split = 'train', 12, 11) THEN 'bad_width'
             WHEN {" OR ".join(bad_number_checks)} THEN 'bad_number'
             WHEN {" OR ".join(f"{name} IS NULL" for name in feed.key)} THEN 'no_key'
             WHEN split = 'train' AND ({feed.label_rule}) IS NOT TRUE THEN 'bad_label'
             ELSE 'ok' END AS status,
        {", ".join(f"if(status = 'ok', typed.{name}, NULL) AS {name}" for name in train_schema.names)}
    FROM typed
    """


SPLIT_PASSENGER_LINES_SQL = _build_split_lines_sql("passenger_csv_lines")
SPLIT_RETAIL_LINES_SQL = _build_split_lines_sql("retail_csv_lines")
PARSED_PASSENGER_LINES_SQL = _build_parsed_lines_sql(
    SPLIT_PASSENGER_LINES_SQL, PASSENGER_FEED
)
PARSED_RETAIL_LINES_SQL = _build_parsed_lines_sql(SPLIT_RETAIL_LINES_SQL, RETAIL_FEED)
