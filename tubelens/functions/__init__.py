"""Column expressions and row-selection helpers shared by the jobs."""

from tubelens.functions.exchange import deal_out
from tubelens.functions.numeric import round_ratio_half_even
from tubelens.functions.ordering import first_per_key, global_position, last_per_key
from tubelens.functions.parse import duration_seconds, parse_counter, parse_instant
from tubelens.functions.text import handle_slug, source_name, strip_unicode

__all__ = [
    "deal_out", "duration_seconds", "first_per_key", "global_position", "handle_slug",
    "last_per_key", "parse_counter", "parse_instant", "round_ratio_half_even", "source_name", "strip_unicode",
]
