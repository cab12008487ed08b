"""Propose regions for city spellings that the region lookup does not know.

Orders hold cities as people typed them.  Each unknown spelling is compared with the known ones by edit
distance, after case, accents and spacing are evened out.  Most known spellings are ruled out without
computing a distance: two texts are at least as far apart as their lengths and their letters differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.logins import is_blank
from fieldops.functions.texts import fold
from fieldops.operators.lookups import at_most

#: The lookup is sent to every task, so its size is checked.
MAX_SPELLINGS = 100_000


def edit_distance(a: str, b: str) -> int:
    """Fewest insertions, deletions and replacements of one character that turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


class KnownSpellings:
    """Finds the known spellings nearest to a text."""

    def __init__(self, spellings: dict[str, str]):
        """``spellings`` maps each known spelling to its region."""
        self.regions = spellings
        self.written: dict[str, list[str]] = {}
        for text in sorted(spellings):
            self.written.setdefault(fold(text), []).append(text)
        self.folded = list(self.written)
        self.letters = {c: i for i, c in enumerate(sorted(set("".join(self.folded))))}
        self.counts = np.array([self._count(t)[0] for t in self.folded]).reshape(len(self.folded), len(self.letters))

    def _count(self, text: str) -> tuple[np.ndarray, int]:
        """How often each letter stands in a text, and how many others do."""
        places = [self.letters[c] for c in text if c in self.letters]
        return np.bincount(places, minlength=len(self.letters)), len(text) - len(places)

    def nearest(self, text: str) -> tuple[str | None, int | None, str | None]:
        """The closest known spelling, its distance, and the region of all at that distance."""
        text = fold(text)
        count, others = self._count(text)
        more = np.maximum(count - self.counts, 0).sum(axis=1) + others
        less = np.maximum(self.counts - count, 0).sum(axis=1)
        least = np.maximum(more, less)  # every edit adds, drops or replaces one letter
        best, found = None, []
        for at in np.argsort(least, kind="stable"):
            if best is not None and least[at] > best:
                break
            distance = edit_distance(text, self.folded[at])
            if best is None or distance < best:
                best, found = distance, []
            if distance == best:
                found += self.written[self.folded[at]]
        regions = {self.regions[t] for t in found}
        return min(found, default=None), best, regions.pop() if len(regions) == 1 else None


def propose_city_regions(unknown: DataFrame, city_regions: DataFrame) -> DataFrame:
    """Each unknown spelling with the closest known one: ``cidade, orders, closest, distance, Regional``.

    ``unknown`` holds ``cidade`` and ``orders``, one row per spelling; blank ones are left out.  Of several
    spellings at the smallest distance, ``closest`` is the first by code point, and ``Regional`` is NULL
    unless all name one region.  With an empty lookup, all three are NULL.
    """
    lookup = city_regions.where("cidade IS NOT NULL").groupBy("cidade").agg(F.max("regional").alias("regional"))
    if not at_most(lookup, MAX_SPELLINGS):
        raise ValueError(f"the region lookup has more than {MAX_SPELLINGS} spellings")
    known = KnownSpellings({r.cidade: r.regional for r in lookup.collect()})

    def propose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            nearest = pd.DataFrame([known.nearest(t) for t in frame["cidade"]], columns=["closest", "distance", "Regional"], dtype=object)
            yield pd.concat([frame.reset_index(drop=True), nearest], axis=1)

    cities = unknown.where(~is_blank("cidade")).select("cidade", "orders")
    return cities.mapInPandas(propose, "cidade string, orders long, closest string, distance int, Regional string")
