"""Allow or block web pages by their address: fixed rules first, then a trained classifier."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, and for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: Addresses made up to train the default classifier: 1 marks those that a corpus should leave out.
LABELLED_URLS = [
    ("https://news.harbour-times.com/en/2023/city-council-vote", 0),
    ("https://www.riverside-library.org/en/catalogue/484", 0),
    ("https://docs.openmeasure.org/en/guide/install.html", 0),
    ("https://blog.gardenpath.net/en/pruning-roses/", 0),
    ("http://www.mathclub.edu/fr/lecons/12", 0),
    ("https://en.wikiworld.org/history/bridges?page=2", 0),
    ("https://museum.oldtown.net/es/exposiciones/9", 0),
    ("https://m.weathernow.com/de/bericht/671", 0),
    ("https://forum.woodworkers.org/en/853/", 0),
    ("https://recipes.homecook.com/fr/soupe-743.html", 0),
    ("http://science-daily.net/en/articles/148", 0),
    ("https://www.cityhospital.org/es/contacto", 0),
    ("https://blog.travelnotes.com/de/alpen/533?ref=x", 0),
    ("https://www.schoolboard.net/en/calendar#top", 0),
    ("https://therapy.clinic-north.org/en/team", 0),
    ("https://thinkers.philosophy.net/en/essay/77", 0),
    ("https://radio.southcoast.com/en/program?utm_source=feed", 0),
    ("http://m.trainspotter.org/de/loks/978", 0),
    ("https://www.nationaltheatre.org/en/season/412", 0),
    ("https://blog.motionlab.net/en/action-station/96", 0),
    ("https://www.thehearth.com/en/fireplaces/305.html", 0),
    ("https://m.theother-paper.org/fr/opinion/588", 0),
    ("http://www.edition-north.com/de/buecher/217", 0),
    ("https://blog.ringing-bells.org/en/tower/64/", 0),
    ("https://tablemakers.com/en/oak/129?page=2&ref=x", 0),
    ("https://www.threerivers.net/es/rutas/840", 0),
    ("https://shannon-institute.org/en/theory/351", 0),
    ("http://blog.inner-garden.com/fr/plantes/702", 0),
    ("https://erosion-research.net/en/soil/276", 0),
    ("https://www.tea-and-honey.org/de/sorten/933", 0),
    ("https://www.cheap-pills-online.com/en/buy-now", 1),
    ("http://cheap-meds.net/en/pills/50-percent-off", 1),
    ("https://pills-discount.org/fr/viagra-pas-cher", 1),
    ("http://best-casino-bonus.com/en/free-spins", 1),
    ("https://casino-royal-win.net/de/bonus?page=2", 1),
    ("https://online-casino.org/es/apuestas", 1),
    ("http://spam-links.com/en/728", 1),
    ("https://link-farm.net/en/seo-backlinks", 1),
    ("http://www.content-farm.org/en/spam/450", 1),
    ("https://free-download-crack.com/en/keygen.html", 1),
    ("http://cracked-warez.net/en/serials/11", 1),
    ("https://xxx-adult-cams.com/en/live", 1),
    ("http://hot-adult-porn.net/en/videos/3", 1),
    ("https://porn-tube.org/es/gratis", 1),
    ("https://ads-tracker.com/en/click?id=7", 1),
    ("http://track-ads.net/fr/banner", 1),
    ("https://free-bets-today.org/en/odds", 1),
    ("http://sports-bets.com/de/win-big", 1),
    ("https://adult-chat.org/de/online", 1),
    ("http://m.adult-dating.com/en/778", 1),
    ("https://www.adult-clips.net/fr/61", 1),
    ("https://ads-network.org/es/track", 1),
    ("http://m.click-track-ads.com/en/340", 1),
    ("https://blog.spam-host.org/de/225", 1),
    ("https://www.free-bets-club.net/es/519", 1),
    ("http://blog.win-casino.com/fr/904", 1),
    ("https://m.farm-of-links.net/en/182", 1),
    ("http://payday-loans-fast.com/en/apply-now", 1),
    ("https://quick-cash-loans.net/en/no-credit-check", 1),
    ("http://replica-watches-cheap.com/en/rolex", 1),
    ("https://make-money-fast.org/en/earn-from-home", 1),
]

N_GRAMS = (3, 4, 5)
BUCKETS = 1 << 16


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; else null."""
    chosen = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def n_gram_buckets(host: str, path: str) -> np.ndarray:
    """Hashed character n-grams; those of the host and those of the path differ."""
    found = []
    for part, text in ((b"h", f"^{host}$"), (b"p", f"^{path}$")):
        data = np.frombuffer(part + text.encode(), np.uint8).astype(np.uint64)
        for n in N_GRAMS:
            if len(data) > n:
                h = np.full(len(data) - n, int(data[0]), np.uint64)
                for i in range(n):
                    h = h * np.uint64(1_000_003) ^ data[1 + i : len(data) - n + 1 + i]
                found.append((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
    return np.unique(np.concatenate(found)).astype(np.int64) if found else np.empty(0, np.int64)


def train_url_classifier(labelled: DataFrame, rounds: int = 1000, rate: float = 5.0, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression on hashed character n-grams; the last weight is the intercept.

    ``labelled`` has ``url`` and ``label`` (1: leave out) and must be small: it is read by
    the driver. Rows without a label are ignored; without any rows every page is allowed.
    """
    table = labelled.filter("label is not null").select(url_host(F.col("url")), url_path(F.col("url")), F.col("label").cast("double")).collect()
    return fit_weights([n_gram_buckets(host, path) for host, path, _ in table], [label for _, _, label in table], rounds, rate, penalty)


def fit_weights(rows: Sequence[np.ndarray], labels: Sequence[float], rounds: int, rate: float, penalty: float) -> np.ndarray:
    """Gradient descent on the mean log loss over rows of buckets."""
    weights = np.zeros(BUCKETS + 1)
    for _ in range(rounds):
        slope = penalty * weights
        for row, label in zip(rows, labels, strict=True):
            wrong = (probability(row, weights) - label) / len(rows)
            slope[row] += wrong / np.sqrt(len(row) + 1)
            slope[BUCKETS] += wrong
        weights -= rate * slope
    return weights


def probability(row: np.ndarray, weights: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-weights[row].sum() / np.sqrt(len(row) + 1) - weights[BUCKETS])))


def filter_urls(pages: DataFrame, url: str, rules: Sequence[Rule], weights: np.ndarray, threshold: float = 0.55) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the classifier's ``score``.

    The longest rule that fits decides; other pages are blocked if the classifier's
    probability exceeds ``threshold``. A null or malformed address has an empty host and
    path, which no rule fits and which the classifier scores like any other. ``pages`` may
    not already have columns of these five names.
    """

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            yield pd.Series([probability(n_gram_buckets(h, p), weights) for h, p in zip(hosts, paths, strict=True)], dtype="float64")

    host, path = F.col("host"), F.col("path")
    return (
        pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
        .withColumn("score", score(host, path))
        .withColumn("rule", longest_rule(host, path, rules))
        .withColumn("verdict", F.coalesce("rule.verdict", F.when(F.col("score") > threshold, "block").otherwise("allow")))
        .withColumn("rule", F.col("rule.name"))
    )
