"""Reference implementation of gzip and JSON Lines decoding, using only the standard library."""

import json
import math
import zlib

NULL_READING = dict.fromkeys(["account", "epoch_time", "steps_count", "glucose_level"])


def gunzip(content: bytes | None) -> tuple[str, bytes]:
    """Return a gzip object's status and decompressed bytes."""
    if not content:
        return "no_content", b""
    decompressed = b""
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        try:
            decompressed += decompressor.decompress(content)
        except zlib.error:
            return "damaged", b""
        if not decompressor.eof:
            return "damaged", b""
        content = decompressor.unused_data
    return "ok", decompressed


def split_lines(decompressed: bytes) -> list[bytes]:
    return decompressed.removesuffix(b"\n").split(b"\n") if decompressed else []


def decode_line(line: bytes) -> tuple[str | None, dict]:
    """Return `(None, reading)` for a valid line, or `(reason, NULL_READING)` for a rejected one."""
    try:
        text = line.decode()
    except UnicodeDecodeError:
        return "bad_encoding", NULL_READING
    if not text.strip(" \t\r\n"):
        return "blank", NULL_READING
    try:
        record = json.loads(text, parse_constant=_reject_json_constant)
    except ValueError:
        return "bad_json", NULL_READING
    if not isinstance(record, dict):
        return "not_object", NULL_READING
    account, epoch_time, steps, level = map(
        record.get, ["account", "time", *list(NULL_READING)[2:]]
    )
    if not isinstance(account, str):
        return "bad_account", NULL_READING
    if not (_is_number(epoch_time) and 0 <= epoch_time < 4_102_444_800):
        return "bad_time", NULL_READING
    if steps is not None and not (type(steps) is int and -(2**63) <= steps < 2**63):
        return "bad_steps", NULL_READING
    if level is not None and not _is_number(level):
        return "bad_glucose", NULL_READING
    level = None if level is None else float(level)
    return None, dict(zip(NULL_READING, [account, float(epoch_time), steps, level]))


def _is_number(value) -> bool:
    return type(value) in (int, float) and math.isfinite(float(str(value)))


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")
