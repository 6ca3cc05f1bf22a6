"""Column functions and wire codecs for draw data, all built from Spark's own functions."""

from drawstats.functions.columns import (
    clean_number,
    date_token,
    days_before,
    ending,
    format_date,
    is_odd,
    last_draw_day,
    number_value,
    pack_tier,
    pad_number,
    parse_wire_date,
    percent_label,
    slot_id,
    tie_key,
    unpack_tier,
    utc_day_number,
)
from drawstats.functions.wire import decode_messages, encode_draws, wire_struct

__all__ = [
    "clean_number", "date_token", "days_before", "decode_messages", "encode_draws", "ending", "format_date",
    "is_odd", "last_draw_day", "number_value", "pack_tier", "pad_number", "parse_wire_date", "percent_label",
    "slot_id", "tie_key", "unpack_tier", "utc_day_number", "wire_struct",
]
