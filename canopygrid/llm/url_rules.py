"""URL allow and block rules, each compiled to a regular expression and its literal tokens.

Rules match a URL's *address*: its host, path and query, such as ``www.example.org/a/b?c=d``. A
*token* is a maximal sequence of ASCII letters and digits, lowercased.
"""

from __future__ import annotations

import re
from typing import NamedTuple

TOKEN_SEPARATOR_PATTERN = "[^A-Za-z0-9]+"

_ANY_SUBDOMAIN = r"^(?:[^/?]*\.)?"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
_END_OF_STRING = r"(?![\s\S])"


class Rule(NamedTuple):
    """A rule matches if ``regex`` is found in the address. Matching addresses have all ``tokens``."""

    name: str
    verdict: str
    is_site: bool
    regex: str
    tokens: list[str]


def site_rule(verdict: str, host: str, path: str = "") -> Rule:
    """Build a rule that matches a host and all its subdomains, with ``path`` as the path prefix."""
    if path[:1] not in ("", "/") or "?" in path:
        raise ValueError(f"{path!r} is not the start of a path")
    name = host.lower() + path
    regex = _ANY_SUBDOMAIN + re.escape(name) + ("" if path else "(?![^/?])")
    return Rule(
        name,
        _validate_verdict(verdict),
        True,
        regex,
        _complete_tokens(name + ("*" if path else "")),
    )


def pattern_rule(verdict: str, pattern: str) -> Rule:
    """Build a case-insensitive rule from an Adblock-style pattern.

    ``*`` matches any text and ``^`` matches a token boundary. A leading ``||`` anchors the pattern
    to the start of the host or a parent domain, and a trailing ``|`` to the end of the address.
    """
    body = pattern.removeprefix("||") if pattern.startswith("||") else f"*{pattern}"
    body = body.removesuffix("|") if body.endswith("|") else f"{body}*"
    parts = [
        _TOKEN_BOUNDARY.join(map(re.escape, part.split("^")))
        for part in body.split("*")
    ]
    parts[0] = (_ANY_SUBDOMAIN if parts[0] else "^") + parts[0]
    parts[-1] += _END_OF_STRING
    # Atomic groups prevent catastrophic backtracking; taking each part's first match is always safe.
    regex = "(?is)" + parts[0] + "".join(f"(?>.*?{part})" for part in parts[1:])
    return Rule(
        pattern, _validate_verdict(verdict), False, regex, _complete_tokens(body)
    )


def _complete_tokens(pattern: str) -> list[str]:
    """Return the sorted, distinct tokens that are not adjacent to a wildcard."""
    candidates = re.findall("[A-Za-z0-9*]+", pattern)
    return sorted({token.lower() for token in candidates if "*" not in token})


def _validate_verdict(verdict: str) -> str:
    if verdict not in ("allow", "block"):
        raise ValueError(f"a verdict is allow or block, not {verdict!r}")
    return verdict
