"""Row-by-row readings of the rules, used only to check the Spark jobs.

They follow the extraction rules literally with Python's json and re
modules, one response at a time.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

NUMBER = re.compile(r"[\s\x1c-\x1f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\x1c-\x1f]*")


def part_number(url):
    digits = ""
    for char in (url or "") + " ":
        if char in "0123456789" and len(digits) < 8:
            digits += char
        elif len(digits) >= 7:
            return digits
        else:
            digits = ""
    return None


def entry_of(status, body):
    if status != 200 or body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    view = doc.get("catalogEntryView")
    if not isinstance(view, list) or not view:
        return None
    first = view[0]
    if not isinstance(first, dict) or not first:
        return None
    return first


def amount(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value) if value != 0 else None
    if isinstance(value, str):
        m = NUMBER.fullmatch(value)
        return float(m.group(1)) if m else None
    return None


def items(entry):
    out = []
    prices = entry.get("price")
    if not isinstance(prices, list):
        return out
    for pos, item in enumerate(prices):
        if not isinstance(item, dict):
            continue
        a = amount(item.get("value"))
        if a is not None:
            out.append((pos, item.get("usage"), a))
    return out


def decide(entry):
    found = items(entry)
    offers = [a for _, u, a in found if u == "Offer"]
    displays = [a for _, u, a in found if u == "Display" and a > 0]
    offer = offers[-1] if offers else None
    display = displays[-1] if displays else None
    was = display if (offer is not None and display is not None and offer != 0 and display > offer) else None
    discount = round((1 - offer / was) * 100) if was is not None else None
    in_stock = ("buyable" not in entry) or entry["buyable"] == "true"
    return offer, display, was, discount, in_stock


def resolved(response_rows):
    """{(run_ts, part_number): entry or None} from (run_ts, pn, status, body) rows."""
    groups = defaultdict(set)
    for run_ts, pn, status, body in response_rows:
        groups[(run_ts, pn)].add((status, body))
    out = {}
    for key, variants in groups.items():
        out[key] = entry_of(*next(iter(variants))) if len(variants) == 1 else None
    return out


def catalogue_versions(products, batches, url_changes, removals):
    """Apply events to a dictionary, one time after another; the versions it went through.

    ``products`` maps ids to (brand, product, category, type, url, active);
    ``batches`` holds (time, batch, [(id, brand, product, category, type, url)]).
    """
    events = defaultdict(lambda: ([], defaultdict(list), set()))
    for at, batch, rows in batches:
        events[at][0].append((batch, rows))
    for pid, url, at in url_changes:
        events[at][1][pid].append(url)
    for pid, at in removals:
        events[at][2].add(pid)
    now = dict(products)
    periods = {pid: [[None, state]] for pid, state in now.items()}
    for at in sorted(events):
        fed, urls, gone = events[at]
        for _, rows in sorted(fed, key=lambda pair: pair[0]):
            if len({row[0] for row in rows}) == len(rows):
                for pid, *fields in rows:
                    now[pid] = (*fields, now[pid][5] if pid in now else True)
        for pid, choices in urls.items():
            if pid in now:
                best = max(choices, key=lambda url: (url is not None, url or ""))
                now[pid] = (*now[pid][:4], best, now[pid][5])
        for pid in gone & now.keys():
            now[pid] = (*now[pid][:5], False)
        for pid, state in now.items():
            seen = periods.setdefault(pid, [])
            if not seen or seen[-1][1] != state:
                seen.append([at, state])
    return [
        (pid, k + 1, *state, start, seen[k + 1][0] if k + 1 < len(seen) else None)
        for pid, seen in periods.items()
        for k, (start, state) in enumerate(seen)
    ]


def _reject(constant):
    raise ValueError(constant)


def json_shape(body):
    """The distinct (path, kind) pairs of a body."""
    try:
        top = json.loads(body, parse_constant=_reject)
    except (ValueError, TypeError):
        return {("$", "invalid")}
    found, waiting = set(), [("$", top)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            kind = "object"
            waiting += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            kind = "array"
            waiting += [(path + "[]", element) for element in value]
        else:
            kind = {str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        found.add((path, kind))
    return found


def shapes_by_run(response_rows):
    """(run_ts, path, kind, responses, is_new) from (run_ts, part number, status, body) rows."""
    counts = defaultdict(int)
    for run_ts, _, _, body in set(response_rows):
        for path, kind in json_shape(body):
            counts[run_ts, path, kind] += 1
    first = {}
    for run_ts, path, kind in sorted(counts):
        first.setdefault((path, kind), run_ts)
    return [(*key, n, key[0] == first[key[1:]]) for key, n in counts.items()]
