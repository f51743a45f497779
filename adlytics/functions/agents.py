"""Device type, operating system and browser classes read from a user agent.

Patterns are case-insensitive and unanchored; the first rule that matches wins.
They are applied after devices are aggregated to one row per (device, agent), so
the regular expressions run once per distinct agent rather than once per event.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlytics.functions.names import col_of

# The phone marker as a whole word.
MOBILE_WORD = r"(?i)\bMobi\b"

# Device type rules, in order: (pattern, class).
DEVICE_RULES = [
    (r"(?i)\b(iPad|Tablet)\b", "Tablet"),
    (MOBILE_WORD, "Mobile"),
    (r"(?i)\bDalvik/", "Mobile"),
]
DEVICE_DEFAULT = "Desktop"

# With phone matching, "Mobi" also counts as the start of a word such as "Mobile".
MOBILE_WORD_START = r"(?i)\bMobi"

# Operating system rules, in order: a token anywhere after an opening parenthesis.
OS_RULES = [
    (r"(?i)\(.*Android", "Android"),
    (r"(?i)\(.*iPhone", "iOS"),
    (r"(?i)\(.*iPad", "iPadOS"),
    (r"(?i)\(.*Macintosh", "macOS"),
    (r"(?i)\(.*Windows", "Windows"),
    (r"(?i)\(.*Linux", "Linux"),
]
OS_DEFAULT = "Other/Unknown"

# Browser rules, in order: (patterns that must all match, pattern that must not, class).
BROWSER_RULES = [
    ([r"(?i)\(.*;\s*wv\)"], None, "Android WebView"),
    ([r"(?i)AppleWebKit", r"(?i)\bMobile\b"],
     r"(?i)(Safari/|Chrome/|CriOS/|Firefox/|FxiOS/|Edg/|OPR/|Opera/)", "iOS WebView"),
    ([r"(?i)Seamonkey/[0-9.]+"], None, "SeaMonkey"),
    ([r"(?i)Firefox/[0-9.]+"], r"(?i)Seamonkey/", "Firefox"),
    ([r"(?i)Chromium/[0-9.]+"], None, "Chromium"),
    ([r"(?i)OPR/[0-9.]+|Opera/[0-9.]+"], None, "Opera"),
    ([r"(?i)Edg/[0-9.]+"], None, "Edge"),
    ([r"(?i)(CriOS|Chrome)/[0-9.]+"], r"(?i)(Chromium/|Edg/|OPR/|Opera/)", "Chrome"),
    ([r"(?i)Safari/[0-9.]+"], r"(?i)(Chrome/|CriOS/|Chromium/|Edg/|OPR/|Opera/)", "Safari"),
]
BROWSER_DEFAULT = "Unknown"


def _chain(rules: list[tuple[Column, str]], default: str) -> Column:
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def device_type(agent: Column | str, match_mobile: bool = False) -> Column:
    """Tablet, Mobile or Desktop.

    The default rule needs the whole word ``Mobi``, so ordinary phone browsers that
    send ``Mobile`` are classed as desktops; ``match_mobile`` accepts ``Mobi`` at
    the start of any word.
    """
    ua = col_of(agent)
    rules = [(MOBILE_WORD_START if match_mobile and p == MOBILE_WORD else p, label)
             for p, label in DEVICE_RULES]
    return _chain([(ua.rlike(p), label) for p, label in rules], DEVICE_DEFAULT)


def os_type(agent: Column | str) -> Column:
    ua = col_of(agent)
    return _chain([(ua.rlike(p), label) for p, label in OS_RULES], OS_DEFAULT)


def browser_name(agent: Column | str) -> Column:
    ua = col_of(agent)
    rules = []
    for needs, forbids, label in BROWSER_RULES:
        cond = None
        for p in needs:
            cond = ua.rlike(p) if cond is None else cond & ua.rlike(p)
        if forbids is not None:
            cond = cond & ~ua.rlike(forbids)
        rules.append((cond, label))
    return _chain(rules, BROWSER_DEFAULT)
