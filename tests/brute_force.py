"""Row-by-row Python reference implementation of parsing and linking, for testing the Spark jobs."""

import json
import re
from collections import defaultdict
from decimal import Decimal
from typing import NamedTuple

from tests.support import read_archive


class Extraction(NamedTuple):
    kind: str
    source_name: str
    key: tuple
    payload: str

    @property
    def contacts(self):
        values = self.payload.split(",") if self.kind in ("phone", "email") else []
        normalized = (value.strip(" ").encode().lower().decode() for value in values)
        return [contact for contact in normalized if contact]

    @property
    def hourly(self):
        match = re.fullmatch(r"([0-9]{1,6}),([0-9]{1,4}) (MIN|HOUR)S?", self.payload)
        if self.kind != "rate" or not match or not int(match[2]):
            return None
        return int(match[1]) * 60 / (int(match[2]) * (60 if match[3] == "HOUR" else 1))


class Record(NamedTuple):
    key: tuple
    ad_id: str | None
    url: str | None


def extraction(kind, line, source_ids):
    """Parse a line into an `Extraction`, or return the rejection reason."""
    fields = (line or "").split("\t")[1 if kind in ("rate", "email") else 0 :]
    if len(fields) != 2:
        return "no_payload" if len(fields) == 1 else "field_count"
    if fields[0].count(":") != 1:
        return "key_parts"
    name, crawl_id = fields[0].split(":")
    if re.fullmatch(r"\s*[+-]?[0-9]+\s*", crawl_id, re.ASCII):
        crawl_id = int(crawl_id)
    source_id = source_ids.get(name, f"unknownsourcename_{name}")
    return Extraction(
        kind, name, (_key_component(source_id), _key_component(crawl_id)), fields[1]
    )


def record(line):
    """Parse a line into a `Record`, or return the rejection reason."""
    fields = (line or "").split("\t")
    if len(fields) != 2:
        return "field_count"
    try:
        document = json.loads(fields[1], parse_float=_number, parse_constant=int)
    except ValueError:
        return "bad_json"
    source = document.get("_source") if isinstance(document, dict) else None
    if (
        not isinstance(source, dict)
        or not {"sources_id", "incoming_id", "id"} <= source.keys()
    ):
        return "missing_field"
    key_parts = source["sources_id"], source["incoming_id"]
    if any(isinstance(part, (list, dict)) for part in key_parts):
        return "bad_key_type"
    return Record(
        tuple(map(_key_component, key_parts)),
        _text(source["id"]),
        _text(source.get("url")),
    )


def _number(text):
    number = Decimal(text)
    return int(number) if number == number.to_integral_value() else float(number)


def _key_component(value):
    if isinstance(value, str):
        return f"s:{value}"
    return f"n:{value}" if type(value) is int else None


def _text(value):
    if not value or isinstance(value, str):
        return value or None
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


class ParsedArchive:
    """Extractions and records parsed from an archive's tables."""

    def __init__(self, tables):
        self.tables = tables
        self.source_ids = {
            name: source_id for source_id, name in tables["source_registry"]
        }
        parsed = (
            extraction(row[0], row[1], self.source_ids)
            for row in tables["extraction_lines"]
        )
        self.extractions = [item for item in parsed if isinstance(item, Extraction)]
        parsed = (record(row[0]) for row in tables["crawl_lines"])
        self.records = [item for item in parsed if isinstance(item, Record)]
        self._by_key = group_by(self.records, lambda item: item.key)

    @classmethod
    def read(cls, archive_dir):
        return cls(read_archive(archive_dir))

    def ad_ids(self, item):
        """Return the ad ID of each record matching an extraction, or `[None]` if none match."""
        return [match.ad_id for match in self._by_key.get(item.key, [])] or [None]

    def by_ad(self):
        """Map every ad ID to its extractions."""
        ads = {item.ad_id: [] for item in self.records if item.ad_id}
        for item in self.extractions:
            for ad_id in set(self.ad_ids(item)) - {None}:
                ads[ad_id].append(item)
        return ads


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def connected_components(memberships):
    """Return the sets of nodes connected by shared tokens."""
    components = {node: frozenset([node]) for node, _ in memberships}
    for token, pairs in group_by(memberships, lambda pair: pair[1]).items():
        if token is not None:
            merged = frozenset().union(*(components[node] for node, _ in pairs))
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def area_under_roc(labeled_scores):
    """Compute ROC AUC from (label, score) pairs: the probability a positive outranks a negative."""
    positives = [score for label, score in labeled_scores if label]
    negatives = [score for label, score in labeled_scores if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
