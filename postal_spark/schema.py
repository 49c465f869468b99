"""Table specifications of a postal address directory release.

A release is a set of sixteen source tables plus one derived table, the
unified address table (one row per postal code, ``cep_unificado``).  Each
spec lists the columns in file order with their type, character limit and
whether a value is required, the candidate keys, the foreign keys and the
file glob the table is delivered under.  Every operator works on logical
table names; only sinks map them to physical names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

INT = "int"
STR = "str"


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # INT or STR
    max_len: int | None = None
    required: bool = False
    domain: tuple[str, ...] | None = None
    comment: str = ""

    @property
    def spark_type(self) -> T.DataType:
        return T.LongType() if self.kind == INT else T.StringType()


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    keys: tuple[tuple[str, ...], ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    file_glob: str | None = None
    derived: bool = False
    comment: str = ""

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def key_columns(self) -> set[str]:
        return {c for key in self.keys for c in key}

    @property
    def required_columns(self) -> list[str]:
        keys = self.key_columns
        return [c.name for c in self.columns if c.required or c.name in keys]

    @property
    def struct(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(
                    c.name,
                    c.spark_type,
                    True,
                    {"comment": c.comment, **({"max_len": c.max_len} if c.max_len else {})},
                )
                for c in self.columns
            ]
        )

    @property
    def glob(self) -> str | None:
        if self.derived:
            return None
        return self.file_glob or f"{self.name.upper()}.TXT"


def _i(name, required=False, comment=""):
    return Column(name, INT, None, required, None, comment)


def _s(name, max_len, required=False, domain=None, comment=""):
    return Column(name, STR, max_len, required, domain, comment)


# Allowed one-letter codes of the coded columns.
SITUATION_CODES = ("0", "1", "2", "3")
LOCALITY_TYPE_CODES = ("D", "M", "P")
RANGE_TYPE_CODES = ("T", "C")
SIDE_CODES = ("A", "P", "I", "D", "E")

# Labels of the locality codes, as the directory documents them.
SITUATION_LABELS = {
    "0": "NAO_CODIFICADA",
    "1": "CODIFICADA",
    "2": "DISTRITO",
    "3": "FASE_CODIFICACAO",
}
LOCALITY_TYPE_LABELS = {"D": "DISTRITO", "M": "MUNICIPIO", "P": "POVOADO"}


LOG_LOCALIDADE = TableSpec(
    "log_localidade",
    (
        _i("loc_nu", comment="locality number"),
        _s("ufe_sg", 2, comment="state code"),
        _s("loc_no", 72, True, comment="locality name"),
        _s("cep", 8, comment="postal code of a locality without street coding"),
        _s("loc_in_sit", 1, True, SITUATION_CODES, "coding situation"),
        _s("loc_in_tipo_loc", 1, True, LOCALITY_TYPE_CODES, "municipality, district or village"),
        _i("loc_nu_sub", comment="parent locality"),
        _s("loc_no_abrev", 36, comment="abbreviated name"),
        _i("mun_nu", comment="official municipality code"),
    ),
    keys=(("loc_nu", "ufe_sg"), ("loc_nu",)),
    foreign_keys=(ForeignKey("loc_nu_sub", "log_localidade", "loc_nu"),),
    comment="localities",
)

LOG_BAIRRO = TableSpec(
    "log_bairro",
    (
        _i("bai_nu"),
        _s("ufe_sg", 2, True),
        _i("loc_nu", True),
        _s("bai_no", 72, True),
        _s("bai_no_abrev", 36),
    ),
    keys=(("bai_nu",),),
    foreign_keys=(ForeignKey("loc_nu", "log_localidade", "loc_nu"),),
    comment="neighbourhoods",
)

LOG_LOGRADOURO = TableSpec(
    "log_logradouro",
    (
        _i("log_nu"),
        _s("ufe_sg", 2, True),
        _i("loc_nu", True),
        _i("bai_nu_ini", True),
        _i("bai_nu_fim"),
        _s("log_no", 100, True),
        _s("log_complemento", 100),
        _s("cep", 8, True),
        _s("tlo_tx", 36, True, comment="street type"),
        _s("log_sta_tlo", 1, comment="S when the type is part of the name"),
        _s("log_no_abrev", 36),
    ),
    keys=(("log_nu",),),
    foreign_keys=(
        ForeignKey("loc_nu", "log_localidade", "loc_nu"),
        ForeignKey("bai_nu_ini", "log_bairro", "bai_nu"),
        ForeignKey("bai_nu_fim", "log_bairro", "bai_nu"),
    ),
    file_glob="LOG_LOGRADOURO_*.TXT",
    comment="streets, sharded by state",
)

LOG_CPC = TableSpec(
    "log_cpc",
    (
        _i("cpc_nu", True),
        _s("ufe_sg", 2, True),
        _i("loc_nu", True),
        _s("cpc_no", 72, True),
        _s("cpc_endereco", 100, True),
        _s("cep", 8, True),
    ),
    keys=(("cpc_nu",),),
    foreign_keys=(ForeignKey("loc_nu", "log_localidade", "loc_nu"),),
    comment="community mailboxes",
)

LOG_GRANDE_USUARIO = TableSpec(
    "log_grande_usuario",
    (
        _i("gru_nu"),
        _s("ufe_sg", 2, True),
        _i("loc_nu", True),
        _i("bai_nu", True),
        _i("log_nu"),
        _s("gru_no", 72, True),
        _s("gru_endereco", 100, True),
        _s("cep", 8, True),
        _s("gru_no_abrev", 36),
    ),
    keys=(("gru_nu",),),
    foreign_keys=(
        ForeignKey("loc_nu", "log_localidade", "loc_nu"),
        ForeignKey("bai_nu", "log_bairro", "bai_nu"),
        ForeignKey("log_nu", "log_logradouro", "log_nu"),
    ),
    comment="large users with their own postal code",
)

LOG_UNID_OPER = TableSpec(
    "log_unid_oper",
    (
        _i("uop_nu"),
        _s("ufe_sg", 2, True),
        _i("loc_nu", True),
        _i("bai_nu", True),
        _i("log_nu"),
        _s("uop_no", 100, True),
        _s("uop_endereco", 100, True),
        _s("cep", 8, True),
        _s("uop_in_cp", 1, comment="S when the unit has PO boxes"),
        _s("uop_no_abrev", 36),
    ),
    keys=(("uop_nu",),),
    foreign_keys=(
        ForeignKey("loc_nu", "log_localidade", "loc_nu"),
        ForeignKey("bai_nu", "log_bairro", "bai_nu"),
        ForeignKey("log_nu", "log_logradouro", "log_nu"),
    ),
    comment="postal units",
)

LOG_FAIXA_UF = TableSpec(
    "log_faixa_uf",
    (_s("ufe_sg", 2), _s("ufe_cep_ini", 8), _s("ufe_cep_fim", 8, True)),
    keys=(("ufe_sg", "ufe_cep_ini"),),
    comment="postal code ranges of states",
)

LOG_VAR_LOC = TableSpec(
    "log_var_loc",
    (_i("loc_nu"), _i("val_nu"), _s("val_tx", 72, True)),
    keys=(("loc_nu", "val_nu"),),
    foreign_keys=(ForeignKey("loc_nu", "log_localidade", "loc_nu"),),
    comment="other names of localities",
)

LOG_FAIXA_LOCALIDADE = TableSpec(
    "log_faixa_localidade",
    (
        _i("loc_nu"),
        _s("loc_cep_ini", 8),
        _s("loc_cep_fim", 8),
        _s("loc_tipo_faixa", 1, domain=RANGE_TYPE_CODES),
    ),
    keys=(("loc_nu", "loc_cep_ini", "loc_tipo_faixa"),),
    foreign_keys=(ForeignKey("loc_nu", "log_localidade", "loc_nu"),),
    comment="postal code ranges of localities",
)

LOG_VAR_BAI = TableSpec(
    "log_var_bai",
    (_i("bai_nu"), _i("vdb_nu"), _s("vdb_tx", 72, True)),
    keys=(("bai_nu", "vdb_nu"),),
    foreign_keys=(ForeignKey("bai_nu", "log_bairro", "bai_nu"),),
    comment="other names of neighbourhoods",
)

LOG_FAIXA_BAIRRO = TableSpec(
    "log_faixa_bairro",
    (_i("bai_nu"), _s("fcb_cep_ini", 8), _s("fcb_cep_fim", 8, True)),
    keys=(("bai_nu", "fcb_cep_ini"),),
    foreign_keys=(ForeignKey("bai_nu", "log_bairro", "bai_nu"),),
    comment="postal code ranges of neighbourhoods",
)

LOG_FAIXA_CPC = TableSpec(
    "log_faixa_cpc",
    (_i("cpc_nu"), _s("cpc_inicial", 6), _s("cpc_final", 6)),
    keys=(("cpc_nu", "cpc_inicial", "cpc_final"),),
    foreign_keys=(ForeignKey("cpc_nu", "log_cpc", "cpc_nu"),),
    comment="box-number ranges of community mailboxes",
)

LOG_VAR_LOG = TableSpec(
    "log_var_log",
    (_i("log_nu"), _i("vlo_nu"), _s("tlo_tx", 36), _s("vlo_tx", 150)),
    keys=(("log_nu", "vlo_nu"),),
    foreign_keys=(ForeignKey("log_nu", "log_logradouro", "log_nu"),),
    comment="other names of streets",
)

LOG_NUM_SEC = TableSpec(
    "log_num_sec",
    (
        _i("log_nu"),
        _s("sec_nu_ini", 10),
        _s("sec_nu_fim", 10),
        _s("sec_in_lado", 1, domain=SIDE_CODES),
    ),
    keys=(("log_nu",),),
    foreign_keys=(ForeignKey("log_nu", "log_logradouro", "log_nu"),),
    comment="house-number sections of streets",
)

LOG_FAIXA_UOP = TableSpec(
    "log_faixa_uop",
    (_i("upo_nu"), _i("fnc_inicial"), _i("fnc_final", True)),
    keys=(("upo_nu", "fnc_inicial"),),
    foreign_keys=(ForeignKey("upo_nu", "log_unid_oper", "uop_nu"),),
    comment="box-number ranges of postal units",
)

ECT_PAIS = TableSpec(
    "ect_pais",
    (
        _s("pai_sg", 2),
        _s("pai_sg_alternativa", 3),
        _s("pai_no_portugues", 72),
        _s("pai_no_ingles", 72),
        _s("pai_no_frances", 72),
        _s("pai_abreviatura", 36),
    ),
    keys=(("pai_sg",),),
    comment="countries",
)

CEP_UNIFICADO = TableSpec(
    "cep_unificado",
    (
        _s("cep", 8),
        _s("logradouro", 100),
        _s("complemento", 100),
        _s("bairro", 72),
        _s("municipio", 72, True),
        _i("municipio_cod_ibge", True),
        _s("uf", 2, True),
        _s("nome", 100),
    ),
    keys=(("cep",),),
    derived=True,
    comment="one address row per postal code",
)

# Source tables in dependency order: a table comes after the tables it references.
SOURCE_TABLES: tuple[TableSpec, ...] = (
    LOG_FAIXA_UF,
    LOG_LOCALIDADE,
    LOG_VAR_LOC,
    LOG_FAIXA_LOCALIDADE,
    LOG_BAIRRO,
    LOG_VAR_BAI,
    LOG_FAIXA_BAIRRO,
    LOG_CPC,
    LOG_FAIXA_CPC,
    LOG_LOGRADOURO,
    LOG_VAR_LOG,
    LOG_NUM_SEC,
    LOG_GRANDE_USUARIO,
    LOG_UNID_OPER,
    LOG_FAIXA_UOP,
    ECT_PAIS,
)

ALL_TABLES: tuple[TableSpec, ...] = SOURCE_TABLES + (CEP_UNIFICADO,)
SPECS: dict[str, TableSpec] = {t.name: t for t in ALL_TABLES}
UNIFIED = CEP_UNIFICADO.name

# Tables shipped as typed rows in a staged release; the other eight arrive as raw lines.
TYPED_TABLES = (
    "log_localidade",
    "log_bairro",
    "log_logradouro",
    "log_cpc",
    "log_grande_usuario",
    "log_unid_oper",
    "log_faixa_uf",
    "ect_pais",
)
LINE_TABLES = (
    "log_var_loc",
    "log_faixa_localidade",
    "log_var_bai",
    "log_faixa_bairro",
    "log_faixa_cpc",
    "log_var_log",
    "log_num_sec",
    "log_faixa_uop",
)


def file_name_of(table: str) -> str:
    """The single file name a one-file table is delivered as."""
    return f"{table.upper()}.TXT"


# The tables that addresses by CEP are made of, and the unified table itself.
CEP_TABLES = (
    "log_localidade",
    "log_bairro",
    "log_logradouro",
    "log_cpc",
    "log_grande_usuario",
    "log_unid_oper",
    UNIFIED,
)

UNIFIED_COLUMNS = CEP_UNIFICADO.column_names
