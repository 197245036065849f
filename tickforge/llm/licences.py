"""Licence scans: what licence each file of a source tree is under.

The lines and paragraphs of a file are compared with licence notices by the
cosine of sparse TF-IDF vectors. A file without a notice of its own takes the
licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.licence_templates import TEMPLATES, YIELDS_TO

THRESHOLD = 0.75
TERMS = re.compile(r"[a-z]+|\d+")
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice|unlicense)([.-][^/]*)?$"
# A line without letters or digits, such as an empty comment line, separates paragraphs.
BLANK = r"\n(?:[^\w\n]*\n)+"
# Every notice holds one of these; paragraphs without them are not compared.
SIGNS = r"(?i)licen[sc]|rights reserved|public domain|permission|redistribution|creative commons|\bcc0\b"


def _terms(text: str) -> Counter:
    """Words and word pairs."""
    words = TERMS.findall(text.lower())
    return Counter(words) + Counter(zip(words, words[1:]))


class LicenceMatcher:
    """An inverted index over the notices: term -> (notice, weight)."""

    def __init__(self, templates: dict[str, list[str]] = TEMPLATES):
        notices = [(name, _terms(text)) for name, texts in templates.items() for text in texts]
        spread = Counter(term for _, terms in notices for term in terms)
        self.names = [name for name, _ in notices]
        self.idf = {term: 1 + math.log(len(notices) / n) for term, n in spread.items()}
        self.unseen = 1 + math.log(len(notices))
        self.postings = defaultdict(list)
        for n, (_, terms) in enumerate(notices):
            size = math.sqrt(sum((count * self.idf[t]) ** 2 for t, count in terms.items()))
            for term, count in terms.items():
                self.postings[term].append((n, count * self.idf[term] / size))

    def compare(self, passage: str) -> tuple[float, str | None]:
        """(cosine, identifier) of the most similar notice."""
        terms, scores, size = _terms(passage), defaultdict(float), 0.0
        for term, count in terms.items():
            weight = count * self.idf.get(term, self.unseen)
            size += weight**2
            for n, other in self.postings.get(term, ()):
                scores[n] += weight * other
        if not scores:
            return 0.0, None
        best = max(scores, key=lambda n: (scores[n], -n))
        return min(1.0, scores[best] / math.sqrt(size)), self.names[best]

    def scan(self, text: str | None, threshold: float = THRESHOLD) -> tuple[float, str | None]:
        """The best match of at least ``threshold`` among paragraphs that speak of a licence, and their lines."""
        best = {}
        for paragraph in re.split(BLANK, text or ""):
            if re.search(SIGNS, paragraph):
                lines = paragraph.split("\n")
                for passage in lines + [paragraph] * (len(lines) > 1):
                    score, name = self.compare(passage)
                    if score >= threshold and score > best.get(name, 0):
                        best[name] = score
        found = [(score, name) for name, score in best.items() if not YIELDS_TO.get(name, set()) & best.keys()]
        return max(found, key=lambda match: match[0], default=(0.0, None))


def own_licence(text: str | Column, threshold: float = THRESHOLD) -> Column:
    """A struct (licence, similarity) of the notice in a text; nulls where there is none."""

    @F.pandas_udf("licence string, similarity double")
    def matched(texts: pd.Series) -> pd.DataFrame:
        matcher = LicenceMatcher()
        found = [matcher.scan(t, threshold) for t in texts]
        rows = [(name, score) if name else (None, None) for score, name in found]
        return pd.DataFrame(rows, columns=["licence", "similarity"]).astype({"licence": object, "similarity": float})

    column = F.col(text) if isinstance(text, str) else text
    return matched(F.when(column.rlike(SIGNS), column))


def scan_licences(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """The licence of each file: all columns but ``text``, with licence, similarity and origin.

    ``origin`` is "own" for a notice in the file, the directory whose licence file
    applies for an inherited one ("" is the root), and null if there is none. Of
    several licence files in a directory the most similar one counts, then the
    smallest identifier. Null paths keep their own notice and inherit nothing;
    null and empty texts have no notice. Repeated rows stay.
    """
    folder = F.regexp_replace(F.regexp_replace(F.col(path), r"[^/]*$", ""), r"/+$", "")
    results = ("licence", "similarity", "origin")
    scanned = files.select(*[c for c in files.columns if c not in (text, *results)], own_licence(text).alias("__own")).withColumn("__folder", folder)

    granted = scanned.where(F.col(path).rlike(LICENCE_FILE) & F.col("__own.licence").isNotNull())
    grants = granted.groupBy(F.col("__folder").alias("above")).agg(F.min(F.struct(-F.col("__own.similarity"), F.col("__own.licence").alias("licence"))).alias("best"))
    # One row per directory and directory above it, so files of a large directory meet no join until the end.
    parts = F.split("__folder", "/")
    chain = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    folders = scanned.where("__folder is not null").select("__folder").distinct()
    lines = folders.select("__folder", F.explode(F.array_distinct(chain)).alias("above"))
    nearest = lines.join(grants, "above").groupBy("__folder").agg(F.max(F.struct(F.length("above"), "above", "best.licence", (-F.col("best.col1")).alias("similarity"))).alias("__near"))

    joined = scanned.join(nearest, "__folder", "left")
    own = F.col("__own.licence").isNotNull()
    return joined.select(
        *[F.col(f"`{c}`") for c in scanned.columns if not c.startswith("__")],
        F.when(own, F.col("__own.licence")).otherwise(F.col("__near.licence")).alias("licence"),
        F.when(own, F.col("__own.similarity")).otherwise(F.col("__near.similarity")).alias("similarity"),
        F.when(own, F.lit("own")).otherwise(F.col("__near.above")).alias("origin"),
    )
