"""Plain-Python statements of the feed rules, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

FEED = {
    "id": "event_id", "source": "source", "city": "city", "region": "region",
    "roadId": "road_id", "timestamp": "ts", "speedKmh": "speed_kmh",
    "vehicleCount": "vehicle_count", "lat": "latitude", "lon": "longitude",
    "ingestTs": "ingest_ts",
}
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
WIRE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})")


class NotStrict(ValueError):
    pass


def strict_load(text: str):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise NotStrict("repeated key")
        return dict(items)

    def constant(name):
        raise NotStrict(name)

    return json.loads(text, object_pairs_hook=pairs, parse_constant=constant)


def try_load(text):
    try:
        return True, strict_load(text)
    except (ValueError, RecursionError):
        return False, None


def triage(status, body):
    if status is None:
        return "timeout", None
    if not 200 <= status <= 299:
        return "http_error", None
    if body is None or body.strip() == "":
        return "empty", None
    ok, value = try_load(body)
    if not ok:
        return "unparseable", None
    if not isinstance(value, (dict, list)):
        return "not_readings", None
    return "ok", value


def readings(value):
    return list(value) if isinstance(value, list) else [value]


def is_number(x):
    return type(x) in (int, float)


def is_whole(x):
    return is_number(x) and float(x).is_integer()


def real_wire_time(x):
    if not isinstance(x, str) or not WIRE.fullmatch(x):
        return False
    try:
        dt.datetime.fromisoformat(x.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def reading_errors(e):
    if not isinstance(e, dict):
        return ["not_object"]
    errs = set()
    given = {FEED[k]: v for k, v in e.items() if k in FEED}
    for key in e:
        if key not in FEED:
            errs.add(f"extra:{key}")
    for field in FEED.values():
        if field != "vehicle_count" and field not in given:
            errs.add(f"missing:{field}")
    if "source" in given and given["source"] not in ("api", "sensor", "gps"):
        errs.add("enum:source")
    for f in ("city", "region", "road_id"):
        if f in given:
            if not isinstance(given[f], str):
                errs.add(f"type:{f}")
            elif given[f] == "":
                errs.add(f"empty:{f}")
    if "event_id" in given and not (isinstance(given["event_id"], str) and UUID.fullmatch(given["event_id"])):
        errs.add("format:event_id")
    for f in ("ts", "ingest_ts"):
        if f in given and not real_wire_time(given[f]):
            errs.add(f"format:{f}")
    for f in ("speed_kmh", "latitude", "longitude"):
        if f in given and not is_number(given[f]):
            errs.add(f"type:{f}")
    if is_number(given.get("latitude")) and abs(given["latitude"]) > 90:
        errs.add("range:latitude")
    if is_number(given.get("longitude")) and abs(given["longitude"]) > 180:
        errs.add("range:longitude")
    if given.get("vehicle_count") is not None:
        c = given["vehicle_count"]
        if not is_whole(c):
            errs.add("type:vehicle_count")
        elif c < 0:
            errs.add("range:vehicle_count")
    return sorted(errs)


def _text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"))


def _number(x):
    if is_number(x):
        return float(x)
    if isinstance(x, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)", x):
        return float(x)
    return None


def _count(x):
    value = None
    if is_whole(x):
        value = int(x)
    elif isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+", x):
        value = int(x)
    if value is not None and -(2**31) <= value < 2**31:
        return value
    return None


def canonical(e):
    if not isinstance(e, dict):
        return {f: None for f in FEED.values()}
    out = {}
    for key, field in FEED.items():
        v = e.get(key)
        if field == "vehicle_count":
            out[field] = _count(v)
        elif field in ("speed_kmh", "latitude", "longitude"):
            out[field] = _number(v)
        else:
            out[field] = _text(v)
    return out
