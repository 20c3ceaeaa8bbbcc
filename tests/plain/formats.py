"""Row-at-a-time reference implementations for documents, batching, CSV and JSON Lines."""

import base64
import json
import math
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from zoneinfo import ZoneInfo

import numpy as np

FIELDS = ("id", "account", "event_time", "purchase", "flg", "score", "comment_text")
NON_FINITE = ("NaN", "Infinity", "-Infinity")
INVALID_JSON = object()
ENCODER = json.JSONEncoder(ensure_ascii=False)
ESCAPE_PATTERN = re.compile(r"\\(?:u(....)|.)")


class NumberLiteral(str):
    """A JSON number stored as its original source text."""

    @property
    def is_integer(self):
        return not set(self) & set(".eE")


def format_timestamp(timestamp, zone="UTC"):
    tzinfo = datetime.strptime(zone, "%z").tzinfo if zone[0] in "+-" else ZoneInfo(zone)
    local = (
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    ).astimezone(tzinfo)
    return (
        local.replace(tzinfo=None).isoformat(timespec="milliseconds")
        + local.strftime("%z")[:5]
    )


def format_number(number):
    """Format a double or float32 in JVM notation, using the fewest digits that round-trip."""
    if math.isnan(number):
        return '"NaN"'
    if math.isinf(number):
        return '"Infinity"' if number > 0 else '"-Infinity"'
    if number == 0 or 0.001 <= abs(number) < 1e7:
        return np.format_float_positional(number, trim="0")
    mantissa, exponent = np.format_float_scientific(number, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"


def encode(value, zone="UTC", fill=False):
    if isinstance(value, dict):
        members = [
            f'"{key}":{encode(member, zone, fill)}'
            for key, member in value.items()
            if fill or member is not None
        ]
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(encode(element, zone, fill) for element in value) + "]"
    if isinstance(value, float | np.float32):
        return format_number(value)
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, datetime):
        value = format_timestamp(value, zone)
    elif isinstance(value, date):
        value = value.isoformat()
    elif isinstance(value, bytes):
        value = base64.b64encode(value).decode()
    return ESCAPE_PATTERN.sub(
        lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], ENCODER.encode(value)
    )


def select_fields(row, names):
    return {name: row[name] for name in names}


def encode_document(row, zone="UTC", fill=False):
    return encode(select_fields(row, FIELDS), zone, fill)


def size(text):
    return len(text.encode())


def encode_doc_id(value, zone="UTC"):
    if value is None or isinstance(value, str):
        return value
    return encode(value, zone).strip('"')


def encode_bulk_action(doc_id):
    return encode({"index": {"_id": doc_id}})


def cut(items, size_of, bulk_actions=1000, bulk_size=5_242_880):
    """Split one task's items into batches, flushing once the action or size limit is reached."""
    batches, batch, batch_bytes = [], [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_of(item)
        if len(batch) >= bulk_actions or batch_bytes >= bulk_size:
            batches.append(batch)
            batch, batch_bytes = [], 0
    return [*batches, batch] if batch else batches


def parse_json(text, unique_keys=False):
    """Parse one strict JSON value, keeping numbers as literals. Return INVALID_JSON on failure."""

    def reject(_):
        raise ValueError

    def build_object(pairs):
        return (
            reject(pairs)
            if unique_keys and len(dict(pairs)) < len(pairs)
            else dict(pairs)
        )

    try:
        return json.loads(
            text,
            parse_int=NumberLiteral,
            parse_float=NumberLiteral,
            parse_constant=reject,
            object_pairs_hook=build_object,
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def get_nested_value(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def as_string(value):
    return value if type(value) is str else None


def as_text(value):
    return (
        str(value)
        if isinstance(value, NumberLiteral) and value.is_integer
        else as_string(value)
    )


def as_long(value):
    is_int64 = (
        isinstance(value, NumberLiteral)
        and value.is_integer
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_int64 else None


def as_double(value):
    return float(value) if isinstance(value, NumberLiteral) else None


def as_boolean(value):
    return value if isinstance(value, bool) else None


def as_timestamp(text, regex, timestamp_format):
    if type(text) is not str or not re.fullmatch(regex, text, re.ASCII):
        return None
    try:
        timestamp = datetime.strptime(text, timestamp_format)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def convert_fields(raw_values, converters):
    """Convert raw values and return the reject reason (None if valid) and the seven fields."""
    values = [
        None if raw is None else convert(raw)
        for raw, convert in zip(raw_values, converters)
    ]
    if any(raw is not None and value is None for raw, value in zip(raw_values, values)):
        return rejected("bad_value")
    return None, dict(zip(FIELDS, values))


def rejected(reason):
    return reason, dict.fromkeys(FIELDS)


def split_csv_record(record, escape='"', trim=False):
    """Split a CSV record into fields, or return None if its quoting is malformed."""
    padding = " " * trim
    fields = []
    rest = record + ","
    while rest:
        rest = rest.lstrip(padding)
        if rest[0] == '"':
            field, rest = _parse_quoted_field(rest, escape)
            trailing_text, comma, rest = rest.lstrip(padding).partition(",")
            if trailing_text or not comma:
                return None
        else:
            field, _, rest = rest.partition(",")
            field = field.rstrip(padding)
            if '"' in field:
                return None
        fields.append(field)
    return fields


def _parse_quoted_field(text, escape):
    """Return the unescaped content of the leading quoted field and the remainder of ``text``."""
    content, pos = [], 1
    while pos < len(text):
        if text[pos] == escape and text[pos + 1] in ('"', escape):
            pos += 1
        elif text[pos] == '"':
            break
        content.append(text[pos])
        pos += 1
    return "".join(content), text[pos + 1 :]


def parse_csv_record(record, escape='"', trim=False, extra=False, optional=False):
    def parse_long(field):
        return (
            as_long(NumberLiteral(field)) if re.fullmatch("-?[0-9]+", field) else None
        )

    def parse_double(field):
        is_number = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", field)
        return float(field) if is_number and math.isfinite(float(field)) else None

    fields = split_csv_record(record, escape, trim)
    if fields is None:
        return rejected("quoting")
    if extra:
        fields = fields[: len(FIELDS)]
    if optional:
        fields += [""] * (len(FIELDS) - len(fields))
    if len(fields) != len(FIELDS):
        return rejected("field_count")
    converters = [
        parse_long,
        parse_long,
        lambda field: as_timestamp(
            field, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"
        ),
        lambda field: as_timestamp(field, r"\d{8}", "%Y%m%d"),
        {"1": True, "0": False}.get,
        parse_double,
        str,
    ]
    return convert_fields([field or None for field in fields], converters)


def split_csv_file(file_text):
    """Split CSV file contents into records, skipping the header and empty lines."""
    records, n_quotes = [""], 0
    for character in file_text:
        n_quotes += character == '"'
        if character == "\n" and n_quotes % 2 == 0:
            records.append("")
        else:
            records[-1] += character
    return [text for record in records[1:] if (text := record.removesuffix("\r"))]


def parse_json_record(line):
    parsed = parse_json(line)
    if not isinstance(parsed, dict):
        return rejected("malformed")
    converters = [as_long, as_long, as_text, as_text, as_boolean, as_double, as_text]
    return convert_fields([parsed.get(name) for name in FIELDS], converters)


def parse_document(doc):
    def parse_timestamp(value):
        regex = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}"
        return as_timestamp(value, regex, "%Y-%m-%dT%H:%M:%S.%f%z")

    def parse_score(value):
        return float(value) if as_string(value) in NON_FINITE else as_double(value)

    parsed = parse_json(doc)
    if not isinstance(parsed, dict):
        return rejected("malformed")
    converters = [
        as_long,
        as_long,
        parse_timestamp,
        parse_timestamp,
        as_boolean,
        parse_score,
        as_string,
    ]
    return convert_fields([parsed.get(name) for name in FIELDS], converters)
