"""A plain-Python statement of the scoring rules, used to check the Spark scorer."""

import math
from decimal import ROUND_HALF_UP, Decimal

import regex

EDGES = regex.compile(r"^[\p{P}$+<=>^`|~]+|[\p{P}$+<=>^`|~]+$")


def _bare(token: str) -> str:
    return EDGES.sub("", token)


def lowered(table: dict) -> dict:
    """The entries by lower-cased token; of equal ones the first by code point."""
    out = {}
    for token in sorted(table):
        out.setdefault(token.lower(), (token, table[token]))
    return out


def lookup(table: dict, token: str):
    low = token.lower()
    return table.get(low) or table.get(_bare(low)) or (None, None)


def score(text, lexicon, modifiers, caps=0.733, degree=0.293, negation=-0.74, before=0.5, after=1.5,
          bang=0.292, max_bangs=4, alpha=15.0):
    if text is None:
        return None
    lexicon, modifiers = lowered(lexicon), lowered(modifiers)
    tokens = text.split()
    kinds = [lookup(modifiers, t)[1] for t in tokens]
    has_lower = any(c.islower() for c in text)
    but_at = next((i for i, t in enumerate(tokens) if _bare(t.lower()) == "but"), None)
    total = 0.0
    hit = False
    for i, tok in enumerate(tokens):
        _, v = lookup(lexicon, tok)
        if v is None:
            continue
        hit = True
        sign = float((v > 0) - (v < 0))
        if any(c.isalpha() for c in tok) and not any(c.islower() for c in tok) and has_lower:
            v += sign * caps
        prev = [kinds[j] for j in range(max(0, i - 3), i)]
        steps = sum(1 for k in prev if k == "booster") - sum(1 for k in prev if k == "dampener")
        v += sign * degree * steps
        if "negator" in prev:
            v *= negation
        if but_at is not None:
            if i < but_at:
                v *= before
            elif i > but_at:
                v *= after
        total += v
    if not hit:
        return 0.0
    if total != 0:
        total += math.copysign(1.0, total) * bang * min(text.count("!"), max_bangs)
    value = total / math.sqrt(total * total + alpha)
    return float(Decimal(repr(value)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
