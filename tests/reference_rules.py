"""Plain-Python statements of the text rules, used as independent references in tests."""

import re

# Python statement of the cleaning steps, used as an independent reference.
_WS = r"\s\x0b\x1c-\x1f\x85   -     　"
_U = r"a-zA-Z0-9./?:@_=#\-"


def py_clean(text, nospace=False):
    t = text.replace("\n", "")
    t = re.sub(r"<[^>]*>|&quot|&nbsp", "", t)
    t = re.sub(r"(?:https?://)?[" + _U + r"]+\.[a-zA-Z]{2,6}[" + _U + r"&]*", "", t)
    t = "".join(
        ch if ("一" <= ch <= "鿿" or ch.isascii() and ch.isalpha() or ch.isdecimal()
               or re.match("[" + _WS + "]", ch) or ch in "+().?^") else " "
        for ch in t
    )
    if nospace:
        t = re.sub("[" + _WS + "]+", "", t)
    else:
        t = re.sub("[" + _WS + "]{2,}", " ", t)
        t = re.sub("^[" + _WS + "]+|[" + _WS + "]+$", "", t)
    return t.lower()
