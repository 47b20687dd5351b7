"""Pages judged by their address alone.

Rules for whole sites decide first.  For all other addresses a vocabulary
does: an Aho-Corasick automaton finds its terms in one pass.  One strict term
is enough to block an address; soft terms are harmless alone and block it only
when several different ones meet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import map_texts

STRICT = "bestiality blowjob bukkake camgirls camsex casino casinos cumshot escorts gangbang hentai hookers incest jackpot milf nudes onlyfans payday porn porno pornography pornstar pussy slots upskirt viagra cialis warez webcamsex xnxx xvideos xxx".split()
SOFT = (
    "ad ads adult affiliate bet bets betting bonus boobs buy cams cash cheap chat click clicks coupon crack cracked dating deal deals discount download erotic farm free gamble gambling gay girls hack hot keygen "
    "link links loan loans lottery meds mature naked nude odds pharmacy pills poker prize promo rated replica roulette seo sex sexy singles spam spins teen torrent torrents track tracker tracking traffic win winner x"
).split()

#: Weight of each term; terms that weigh 1 together block an address.
VOCABULARY: dict[str, float] = dict.fromkeys(SOFT, 0.5) | dict.fromkeys(STRICT, 1.0)


@lru_cache(maxsize=2)
def _automaton(terms: tuple[str, ...]):
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, term)
    found.make_automaton()
    return found


def terms_in(address: str, terms: tuple[str, ...]) -> set[str]:
    """The terms that stand in the address with no letter beside them."""
    address = unquote(address).lower()
    if not terms or not address:
        return set()
    return {
        term for end, term in _automaton(terms).iter(address)
        if not address[end + 1:end + 2].isalpha() and (end < len(term) or not address[end - len(term)].isalpha())
    }


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null."""
    fitting = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = (), vocabulary: Mapping[str, float] = VOCABULARY,
          url: str = "url", keep: Sequence[str] | None = None) -> DataFrame:
    """Pages with ``host``, ``path``, ``rule``, ``verdict`` and the ``terms`` found in their address.

    A rule is ``(host, path, "allow" or "block")``.  It holds for the host
    and everything below it where the path begins with the rule's, and the
    longest such rule decides.  It is meant for a list that a person keeps.
    Without a rule, an address is blocked if the weights of its different
    terms add up to 1.  Terms are looked for up to the query string.  A null
    or empty address is allowed.  Repeated rows are judged each for itself,
    and existing columns with the names of new ones are replaced.
    """
    terms = tuple(sorted(t for t in vocabulary if t))
    host, path = host_and_path(F.col(f"`{url}`"))
    new = {"host", "path", "rule", "verdict", "terms"}
    keep = [c for c in (pages.columns if keep is None else keep) if c.lower() not in new]
    parts = pages.select(*(F.col(f"`{c}`") for c in keep), host.alias("host"), path.alias("path"), F.regexp_extract(f"`{url}`", "^[^?#]*", 0).alias("__address"))

    def run(addresses: pa.Array):
        found = [sorted(terms_in(a, terms)) for a in addresses.to_pylist()]
        return [found, [sum(vocabulary[t] for t in hits) >= 1 for hits in found]]

    judged = map_texts(parts, run, [("terms", "array<string>"), ("__blocked", "boolean")], "__address", [*keep, "host", "path"])
    judged = judged.withColumn("__rule", _rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("__blocked"), "block").otherwise("allow")
    return judged.select(*(F.col(f"`{c}`") for c in keep), "host", "path", F.col("__rule.rule").alias("rule"), F.coalesce("__rule.verdict", own).alias("verdict"), "terms")
