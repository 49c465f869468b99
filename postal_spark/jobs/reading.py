"""Jobs that read and clean release tables, and column-level transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import split_address as split_address_expr
from ..functions.address import street_name as street_name_expr
from ..functions.codes import locality_type_label, situation_label
from ..operators.lookup import normalized_ceps
from ..schema import LINE_TABLES, SPECS, file_name_of
from ..sources.lines import N_FIELDS, cleaned_field_list, read_line_table, stage_release_lines
from ..sources.tables import read_table
from .sql_fragments import all_sources_cte, clean, cleaned, latin1, normalized, split_head, split_tail


def _typed(spark, root, name) -> DataFrame:
    return read_table(spark, root, name)


def _lines(spark, root, name) -> DataFrame:
    return read_line_table(spark, root, name)[0]


def read_localities(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, "log_localidade")


def read_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, "log_bairro")


def read_streets(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, "log_logradouro")


def read_community_boxes(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, "log_cpc")


def read_large_users(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, "log_grande_usuario")


def read_postal_units(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, "log_unid_oper")


def read_state_ranges(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, "log_faixa_uf")


def read_countries(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, "ect_pais")


def read_locality_variants(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root, "log_var_loc")


def read_locality_ranges(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root, "log_faixa_localidade")


def read_neighbourhood_variants(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root, "log_var_bai")


def read_neighbourhood_ranges(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root, "log_faixa_bairro")


def read_box_ranges(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root, "log_faixa_cpc")


def read_street_variants(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root, "log_var_log")


def read_number_sections(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root, "log_num_sec")


def read_unit_box_ranges(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root, "log_faixa_uop")


def clean_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line as its list of cleaned fields (extra fields kept)."""
    lines = spark.read.parquet(f"{root.rstrip('/')}/release_lines.parquet")
    return lines.select("file_name", "line_pos", cleaned_field_list(F.col("line")).alias("fields"))


def decode_codes(spark: SparkSession, root: str) -> DataFrame:
    """Locality codes next to their named values."""
    loc = read_localities(spark, root)
    return loc.select(
        "loc_nu",
        "loc_in_sit",
        situation_label(F.col("loc_in_sit")).alias("sit_label"),
        "loc_in_tipo_loc",
        locality_type_label(F.col("loc_in_tipo_loc")).alias("tipo_label"),
    )


def street_name(spark: SparkSession, root: str) -> DataFrame:
    """Display name of every street row."""
    s = read_streets(spark, root)
    return s.select(
        "log_nu", street_name_expr(F.col("tlo_tx"), F.col("log_no"), F.col("log_sta_tlo")).alias("logradouro")
    )


def split_address(spark: SparkSession, root: str) -> DataFrame:
    """Street and complement of the free-text addresses of three tables."""
    parts = []
    for table, key, address in (
        ("log_cpc", "cpc_nu", "cpc_endereco"),
        ("log_grande_usuario", "gru_nu", "gru_endereco"),
        ("log_unid_oper", "uop_nu", "uop_endereco"),
    ):
        street, complement = split_address_expr(F.col(address))
        parts.append(
            read_table(spark, root, table).select(
                F.lit(table).alias("source"),
                F.col(key).alias("id"),
                street.alias("logradouro"),
                complement.alias("complemento"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def normalize_cep(spark: SparkSession, root: str) -> DataFrame:
    """Every logged lookup with its normalized CEP."""
    return normalized_ceps(spark.read.parquet(f"{root.rstrip('/')}/cep_lookups.parquet"))


# Reference SQL (DuckDB, staged tables as views) stating what the jobs return.

READ_LOCALITIES_SQL = cleaned("log_localidade")
READ_STREETS_SQL = cleaned("log_logradouro")
READ_LARGE_USERS_SQL = cleaned("log_grande_usuario")
NORMALIZE_CEP_SQL = f"SELECT lookup_id, cep_text, {normalized('cep_text')} AS cep FROM cep_lookups"
READ_NEIGHBOURHOODS_SQL = cleaned("log_bairro")
READ_COMMUNITY_BOXES_SQL = cleaned("log_cpc")
READ_POSTAL_UNITS_SQL = cleaned("log_unid_oper")
READ_STATE_RANGES_SQL = cleaned("log_faixa_uf")
READ_COUNTRIES_SQL = cleaned("ect_pais")
READ_LOCALITY_VARIANTS_SQL = f"{all_sources_cte()} SELECT * FROM t_log_var_loc"
READ_LOCALITY_RANGES_SQL = f"{all_sources_cte()} SELECT * FROM t_log_faixa_localidade"
READ_NEIGHBOURHOOD_VARIANTS_SQL = f"{all_sources_cte()} SELECT * FROM t_log_var_bai"
READ_NEIGHBOURHOOD_RANGES_SQL = f"{all_sources_cte()} SELECT * FROM t_log_faixa_bairro"
READ_BOX_RANGES_SQL = f"{all_sources_cte()} SELECT * FROM t_log_faixa_cpc"
READ_STREET_VARIANTS_SQL = f"{all_sources_cte()} SELECT * FROM t_log_var_log"
READ_NUMBER_SECTIONS_SQL = f"{all_sources_cte()} SELECT * FROM t_log_num_sec"
READ_UNIT_BOX_RANGES_SQL = f"{all_sources_cte()} SELECT * FROM t_log_faixa_uop"
CLEAN_FIELDS_SQL = (
    f"SELECT file_name, line_pos, list_transform(string_split({latin1('line')}, '@'), "
    f"lambda x: {clean('x')}) AS fields FROM release_lines"
)
DECODE_CODES_SQL = (
    f"WITH loc AS ({cleaned('log_localidade')}) SELECT loc_nu, loc_in_sit, CASE loc_in_sit "
    "WHEN '0' THEN 'NAO_CODIFICADA' WHEN '1' THEN 'CODIFICADA' WHEN '2' THEN 'DISTRITO' "
    "WHEN '3' THEN 'FASE_CODIFICACAO' END AS sit_label, loc_in_tipo_loc, CASE loc_in_tipo_loc "
    "WHEN 'D' THEN 'DISTRITO' WHEN 'M' THEN 'MUNICIPIO' WHEN 'P' THEN 'POVOADO' END AS tipo_label FROM loc"
)
STREET_NAME_SQL = (
    f"WITH st AS ({cleaned('log_logradouro')}) SELECT log_nu, CASE WHEN log_sta_tlo = 'S' "
    "THEN tlo_tx || ' ' || log_no ELSE log_no END AS logradouro FROM st"
)
SPLIT_ADDRESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, {k} AS id, {split_head(a)} AS logradouro, {split_tail(a)} AS complemento "
    f"FROM ({cleaned(t)})"
    for t, k, a in (
        ("log_cpc", "cpc_nu", "cpc_endereco"),
        ("log_grande_usuario", "gru_nu", "gru_endereco"),
        ("log_unid_oper", "uop_nu", "uop_endereco"),
    )
)


def bind_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line of the eight text files with its cleaned fields bound to
    column names by position (missing fields NULL, extra fields dropped)."""
    lines = spark.read.parquet(f"{root.rstrip('/')}/release_lines.parquet")
    parts = []
    for name in LINE_TABLES:
        spec = SPECS[name]
        staged = stage_release_lines(lines, name)
        bound = F.map_from_arrays(
            F.array(*[F.lit(c) for c in spec.column_names]),
            F.array(*[F.col(c) for c in spec.column_names]),
        )
        parts.append(
            staged.select(
                F.lit(file_name_of(name)).alias("file_name"),
                "line_pos",
                F.col(N_FIELDS).alias("n_fields"),
                bound.alias("fields"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
