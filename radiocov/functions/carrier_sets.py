"""Serialize and parse ``arfcn_str``: the carriers measured in a cell, grouped by operator label.

New rows store sorted JSON, ``{"1":["1650","400"],"None":["NIL"]}``. Legacy rows store unordered
sets in single quotes, ``{'None': {'NIL'}, '1': {'400', '1650'}}``. The parsers accept both formats.
"""

from radiocov.config import CarrierPlan
from radiocov.functions.sql import literal
from radiocov.functions.text import NIL

NO_OPERATOR = "None"

_GROUP_PATTERN = r"""['"][^'"]*['"]\s*:\s*[{\[][^{}\[\]]*[}\]]"""
_LABEL_PATTERN = r"""^.([^'"]*)"""
_CARRIER_PATTERN = r"""['"]([0-9]+)['"](?!\s*:)"""


def serialize_carrier_set(
    carriers: str, has_null_carrier: str, plan: CarrierPlan
) -> str:
    """Serialize an array of distinct carriers to JSON, adding ``NIL`` if ``has_null_carrier`` is true."""
    carrier_strings = f"CAST({carriers} AS array<string>)"

    def to_string_array(values) -> str:
        return f"CAST(array({', '.join(map(str, values))}) AS array<string>)"

    unmatched = f"array_except({carrier_strings}, {to_string_array(sum(plan, ()))})"
    groups = {
        str(i): f"array_intersect({carrier_strings}, {to_string_array(earfcns)})"
        for i, earfcns in enumerate(plan)
    }
    groups[NO_OPERATOR] = (
        f"concat({unmatched}, IF({has_null_carrier}, array('{NIL}'), array()))"
    )
    json_fields = (
        f"""'"{label}":["' || nullif(array_join(sort_array({group}), '","'), '') || '"]'"""
        for label, group in groups.items()
    )
    return f"concat('{{', concat_ws(',', {', '.join(json_fields)}), '}}')"


def extract_carrier_groups(text: str) -> str:
    """Split a serialized carrier set into groups, each holding one label and its carriers."""
    return f"regexp_extract_all({text}, {literal(_GROUP_PATTERN)}, 0)"


def extract_group_label(group: str) -> str:
    return f"regexp_extract({group}, {literal(_LABEL_PATTERN)}, 1)"


def extract_carriers(text: str) -> str:
    """Extract the carrier numbers from a serialized carrier set or one of its groups."""
    matches = f"regexp_extract_all({text}, {literal(_CARRIER_PATTERN)}, 1)"
    return f"try_cast({matches} AS array<int>)"
