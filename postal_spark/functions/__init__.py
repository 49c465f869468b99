"""Column-level functions: cleaning, parsing, postal codes and addresses."""

from .address import split_address, street_name
from .cep import normalize_cep
from .codes import locality_type_label, situation_label
from .text import WHITESPACE, clean, clean_fields, parse_integer, split_fields, strip_ws

__all__ = [
    "WHITESPACE",
    "clean",
    "clean_fields",
    "locality_type_label",
    "normalize_cep",
    "parse_integer",
    "situation_label",
    "split_address",
    "split_fields",
    "street_name",
    "strip_ws",
]
