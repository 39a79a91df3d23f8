"""Reads JSON of any depth: the parser keeps its own stack."""

from __future__ import annotations

import re
import sys
from json.decoder import scanstring

from pyspark import cloudpickle

# This code runs in Python workers, which need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(r'[ \t\r\n]*(?:([{}\[\],:])|(")|(-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?|true|false|null)|$)')


def parse(text: str):
    """The value of a JSON text, with numbers and booleans as they are written.

    Raises ValueError for text that is not JSON.
    """
    stack: list[list] = []  # open containers, each with its waiting key
    result, at, before = [], 0, ""
    while True:
        token = _TOKEN.match(text, at)
        if token is None:
            raise ValueError(f"unexpected character at {at}")
        at = token.end()
        mark, quote, plain = token.groups()
        if not (mark or quote or plain):
            break
        ends_value = before in ("value", "}", "]")
        if mark in (",", ":"):
            if not ends_value or not stack or (mark == ":") != (isinstance(stack[-1][0], dict) and stack[-1][1] is None and stack[-1][2]):
                raise ValueError(f"unexpected {mark!r} at {at}")
            if mark == ":":
                stack[-1][1], stack[-1][2] = result.pop(), False
            before = mark
            continue
        if mark in ("}", "]"):
            if not stack or before in (",", ":") or isinstance(stack[-1][0], dict) != (mark == "}") or stack[-1][2]:
                raise ValueError(f"unexpected {mark!r} at {at}")
            value = stack.pop()[0]
        elif ends_value:
            raise ValueError(f"a value follows another at {at}")
        elif mark:
            stack.append([{} if mark == "{" else [], None, False])
            before = mark
            continue
        elif quote:
            value, at = scanstring(text, at, False)
        else:
            value = None if plain == "null" else plain
        before = "value"
        if not stack:
            result.append(value)
        elif isinstance(stack[-1][0], list):
            stack[-1][0].append(value)
        elif stack[-1][1] is None:  # a key, until its colon comes
            if not isinstance(value, str):
                raise ValueError(f"a key is not text at {at}")
            result.append(value)
            stack[-1][2] = True
        else:
            stack[-1][0][stack[-1][1]] = value
            stack[-1][1] = None
    if stack or len(result) != 1:
        raise ValueError("the text ends early")
    return result[0]


def listing_nodes(text: str, fields: list[str]) -> list[dict]:
    """All nodes of a listing at any depth: kind and the named data fields."""
    out, open_ = [], [parse(text)]
    while open_:
        listing = open_.pop()
        if not isinstance(listing, dict):  # a leaf's empty text
            continue
        for node in (listing.get("data") or {}).get("children") or []:
            data = node.get("data") or {}
            out.append({"kind": node.get("kind"), **{f: data.get(f) for f in fields}})
            open_.append(data.get("replies"))
    return out
