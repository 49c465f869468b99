"""SQL text shared by the reference queries that state what the jobs return.

The reference queries are plain SQL over the staged tables registered as views
under their own names (they run on DuckDB in the tests).  They restate each
job's rules independently of the DataFrame code.
"""

from __future__ import annotations

from ..functions.text import WHITESPACE
from ..schema import INT, LINE_TABLES, SOURCE_TABLES, SPECS, TYPED_TABLES

WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def clean(expr: str) -> str:
    return f"nullif(trim(CAST({expr} AS VARCHAR), {WS}), '')"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def cleaned(table: str) -> str:
    """SELECT of a typed table with text cleaned."""
    cols = ", ".join(
        c.name if c.kind == INT else f"{clean(c.name)} AS {c.name}" for c in SPECS[table].columns
    )
    return f"SELECT {cols} FROM {table}"


def split_head(a: str) -> str:
    return f"CASE WHEN strpos({a}, ',') > 0 THEN {strip(f'substr({a}, 1, strpos({a}, {chr(39)},{chr(39)}) - 1)')} ELSE {strip(a)} END"


def split_tail(a: str) -> str:
    return f"CASE WHEN strpos({a}, ',') > 0 THEN {strip(f'substr({a}, strpos({a}, {chr(39)},{chr(39)}) + 1)')} END"


def normalized(expr: str) -> str:
    return strip(f"replace({expr}, '-', '')")


CEP_SOURCES_CTE = (
    "WITH loc AS ("
    + cleaned("log_localidade")
    + "), bai AS ("
    + cleaned("log_bairro")
    + "), st AS ("
    + cleaned("log_logradouro")
    + "), cpc AS ("
    + cleaned("log_cpc")
    + "), gru AS ("
    + cleaned("log_grande_usuario")
    + "), uop AS ("
    + cleaned("log_unid_oper")
    + "), mun AS (SELECT l.loc_nu, coalesce(p.loc_no, l.loc_no) AS municipio, "
    "coalesce(p.mun_nu, l.mun_nu) AS code FROM loc l LEFT JOIN loc p ON l.loc_nu_sub = p.loc_nu)"
)

STREET_BRANCH = (
    "SELECT s.cep, CASE WHEN s.log_sta_tlo = 'S' THEN s.tlo_tx || ' ' || s.log_no ELSE s.log_no END "
    "AS logradouro, CAST(NULL AS VARCHAR) AS complemento, b.bai_no AS bairro, l.loc_no AS municipio, "
    "l.mun_nu AS municipio_cod_ibge, s.ufe_sg AS uf, CAST(NULL AS VARCHAR) AS nome "
    "FROM st s JOIN loc l ON s.loc_nu = l.loc_nu JOIN bai b ON s.bai_nu_ini = b.bai_nu"
)
LOCALITY_BRANCH = (
    "SELECT cep, NULL, NULL, NULL, loc_no, mun_nu, ufe_sg, NULL FROM loc "
    "WHERE cep IS NOT NULL AND loc_nu_sub IS NULL AND mun_nu IS NOT NULL"
)
DISTRICT_BRANCH = (
    "SELECT c.cep, NULL, NULL, c.loc_no, p.loc_no, p.mun_nu, c.ufe_sg, NULL FROM loc c "
    "JOIN loc p ON c.loc_nu_sub = p.loc_nu WHERE c.cep IS NOT NULL AND p.mun_nu IS NOT NULL"
)
BOX_BRANCH = (
    f"SELECT x.cep, {split_head('x.cpc_endereco')}, {split_tail('x.cpc_endereco')}, NULL, "
    "m.municipio, m.code, x.ufe_sg, x.cpc_no FROM cpc x JOIN mun m ON x.loc_nu = m.loc_nu"
)
LARGE_USER_BRANCH = (
    f"SELECT x.cep, {split_head('x.gru_endereco')}, {split_tail('x.gru_endereco')}, b.bai_no, "
    "m.municipio, m.code, x.ufe_sg, x.gru_no FROM gru x JOIN mun m ON x.loc_nu = m.loc_nu "
    "JOIN bai b ON x.bai_nu = b.bai_nu"
)
POSTAL_UNIT_BRANCH = (
    f"SELECT x.cep, {split_head('x.uop_endereco')}, {split_tail('x.uop_endereco')}, b.bai_no, "
    "m.municipio, m.code, x.ufe_sg, x.uop_no FROM uop x JOIN mun m ON x.loc_nu = m.loc_nu "
    "JOIN bai b ON x.bai_nu = b.bai_nu WHERE m.code IS NOT NULL"
)
UNIFIED_CTE = (
    CEP_SOURCES_CTE
    + ", uni AS ("
    + " UNION ALL ".join(
        [STREET_BRANCH, LOCALITY_BRANCH, DISTRICT_BRANCH, BOX_BRANCH, LARGE_USER_BRANCH, POSTAL_UNIT_BRANCH]
    )
    + ")"
)
LOOKUPS_CTE = (
    f", lk AS (SELECT DISTINCT lookup_id, requested_at, channel, {normalized('cep_text')} AS cep "
    "FROM cep_lookups), req AS (SELECT * FROM lk WHERE cep IS NOT NULL AND cep <> '')"
)


# ---- raw lines, all sixteen sources and the checks -------------------------------

CR = "chr(13)"


def latin1(blob: str) -> str:
    """Latin-1 text of a blob: each byte becomes the character of that code."""
    return (
        f"array_to_string(list_transform(regexp_extract_all(hex({blob}), '..'), "
        f"lambda x: chr(CAST('0x' || x AS INTEGER))), '')"
    )


def parse_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def staged_line_table(name: str) -> str:
    """Cleaned text fields of one raw file, with the field count."""
    spec = SPECS[name]
    fields = f"string_split(regexp_replace({latin1('line')}, {CR} || '$', ''), '@')"
    cols = ", ".join(f"{clean(f'f[{i + 1}]')} AS {c.name}" for i, c in enumerate(spec.columns))
    return (
        f"SELECT line_pos, len(f) AS n_fields, {cols} FROM (SELECT line_pos, {fields} AS f "
        f"FROM release_lines WHERE file_name = '{name.upper()}.TXT')"
    )


def typed_line_table(name: str) -> str:
    spec = SPECS[name]
    cols = ", ".join(parse_int(c.name) + f" AS {c.name}" if c.kind == INT else c.name for c in spec.columns)
    return f"SELECT line_pos, {cols} FROM s_{name}"


def all_sources_cte() -> str:
    """t_<table> (typed, cleaned) for all sixteen sources; s_<table> (staged) for raw files."""
    parts = [f"t_{n} AS ({cleaned(n)})" for n in TYPED_TABLES]
    for n in LINE_TABLES:
        parts.append(f"s_{n} AS ({staged_line_table(n)})")
        parts.append(f"t_{n} AS ({typed_line_table(n)})")
    return "WITH " + ", ".join(parts)


def _source_specs():
    return SOURCE_TABLES


def unique_sql() -> str:
    parts = []
    for spec in _source_specs():
        for key in spec.keys:
            present = " AND ".join(f"{c} IS NOT NULL" for c in key)
            value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
            parts.append(
                f"SELECT '{spec.name}' AS table_name, '{','.join(key)}' AS key_columns, {value} AS key_value, "
                f"count(*) AS n_rows FROM t_{spec.name} WHERE {present} GROUP BY {', '.join(key)} HAVING count(*) > 1"
            )
    return " UNION ALL ".join(parts)


def foreign_key_sql() -> str:
    parts = []
    for spec in _source_specs():
        for fk in spec.foreign_keys:
            parts.append(
                f"SELECT '{spec.name}' AS table_name, '{fk.column}' AS column_name, {fk.column} AS value, "
                f"count(*) AS n_rows FROM t_{spec.name} WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
                f"(SELECT {fk.parent_column} FROM t_{fk.parent} WHERE {fk.parent_column} IS NOT NULL) "
                f"GROUP BY {fk.column}"
            )
    return " UNION ALL ".join(parts)


def not_null_sql() -> str:
    parts = [
        f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_rows "
        f"FROM t_{spec.name}"
        for spec in _source_specs()
        for c in spec.required_columns
    ]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE n_rows > 0"


def lengths_sql() -> str:
    parts = [
        f"SELECT '{spec.name}' AS table_name, '{c.name}' AS column_name, CAST(max(length({c.name})) AS INTEGER) "
        f"AS max_length, count(*) FILTER (WHERE length({c.name}) > {c.max_len}) AS n_rows FROM t_{spec.name}"
        for spec in _source_specs()
        for c in spec.columns
        if c.kind != INT and c.max_len
    ]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE n_rows > 0"


def domains_sql() -> str:
    parts = []
    for spec in _source_specs():
        for c in spec.columns:
            if c.domain:
                allowed = ", ".join(f"'{v}'" for v in c.domain)
                parts.append(
                    f"SELECT '{spec.name}' AS table_name, 'code' AS rule, '{c.name}' AS column_name, "
                    f"{c.name} AS value, count(*) AS n_rows FROM t_{spec.name} WHERE {c.name} IS NOT NULL "
                    f"AND {c.name} NOT IN ({allowed}) GROUP BY {c.name}"
                )
        if spec.name in LINE_TABLES:
            for c in spec.columns:
                if c.kind == INT:
                    parts.append(
                        f"SELECT '{spec.name}', 'not_integer', '{c.name}', {c.name}, count(*) FROM s_{spec.name} "
                        f"WHERE {c.name} IS NOT NULL AND NOT regexp_full_match({c.name}, '[+-]?[0-9]+') "
                        f"GROUP BY {c.name}"
                    )
            parts.append(
                f"SELECT '{spec.name}', 'short_row', NULL, NULL, count(*) FROM s_{spec.name} "
                f"WHERE n_fields < {len(spec.columns)} HAVING count(*) > 0"
            )
    return " UNION ALL ".join(parts)


def unified_faults_sql() -> str:
    spec = SPECS["cep_unificado"]
    parts = [
        "SELECT 'duplicate_cep' AS rule, 'cep' AS column_name, cep AS value, count(*) AS n_rows FROM uni "
        "WHERE cep IS NOT NULL GROUP BY cep HAVING count(*) > 1"
    ]
    for c in spec.required_columns:
        parts.append(
            f"SELECT 'null_required', '{c}', NULL, count(*) FROM uni WHERE {c} IS NULL HAVING count(*) > 0"
        )
    for c in spec.columns:
        if c.kind != INT and c.max_len:
            parts.append(
                f"SELECT 'too_long', '{c.name}', NULL, count(*) FROM uni WHERE length({c.name}) > {c.max_len} "
                "HAVING count(*) > 0"
            )
    return " UNION ALL ".join(parts)


def quarantine_sql() -> str:
    parts = []
    for name in LINE_TABLES:
        spec = SPECS[name]
        ints = [c.name for c in spec.columns if c.kind == INT]
        conds = {
            "short_row": f"n_fields < {len(spec.columns)}",
            "not_integer": " OR ".join(
                f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '[+-]?[0-9]+'))" for c in ints
            ) or "false",
            "bad_code": " OR ".join(
                f"({c.name} IS NOT NULL AND {c.name} NOT IN ({', '.join(repr(v) for v in c.domain)}))"
                for c in spec.columns
                if c.domain
            ) or "false",
            "missing_required": " OR ".join(
                f"({parse_int(c) if c in ints else c}) IS NULL" for c in spec.required_columns
            ),
            "too_long": " OR ".join(
                f"coalesce(length({c.name}) > {c.max_len}, false)" for c in spec.columns if c.kind != INT and c.max_len
            ) or "false",
        }
        reasons = "list_filter([" + ", ".join(
            f"CASE WHEN coalesce({cond}, false) THEN '{r}' END" for r, cond in sorted(conds.items())
        ) + "], lambda x: x IS NOT NULL)"
        parts.append(
            f"SELECT '{name.upper()}.TXT' AS file_name, line_pos, {reasons} AS reasons FROM s_{name}"
        )
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE len(reasons) > 0"
