"""Brute-force, Spark-free reference implementations for queries that have no SQL equivalent."""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, datetime
from functools import cache
from unicodedata import normalize
from xml.etree import ElementTree

import numpy as np
import regex

from quirelake.functions.analysis import ENGLISH_STOP_WORDS
from quirelake.functions.stemming import stem
from quirelake.operators.tfidf import default_stop_words
from tests.support import read_table_rows


def read_xml_pages(
    data_dir: str, folder_pattern: str
) -> Iterator[tuple[dict, ElementTree.Element]]:
    """Yield the well-formed XML pages in folders matching a regex, oldest first."""
    files = read_table_rows(data_dir, "landed_files")
    for file in sorted(
        files, key=lambda file: (file["modified_at"], file["file_name"])
    ):
        if regex.fullmatch(folder_pattern, file["folder"]):
            with suppress(ElementTree.ParseError):
                yield file, ElementTree.fromstring(file["content"] or b"")


def parse_date(text: str | None) -> date | None:
    with suppress(ValueError):
        return (
            date.fromisoformat(text[:10])
            if regex.match(r"....-..-..", text or "")
            else None
        )


def parse_instant(text: str | None) -> datetime | None:
    with suppress(ValueError):
        return (
            datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
            if len(text or "") == 20
            else None
        )


def read_harvest_records(
    data_dir: str, file_filter=bool
) -> Iterator[tuple[tuple, dict, ElementTree.Element]]:
    """Yield ((file name, position), paper columns, XML element) per record, in harvest order."""
    for file, page in read_xml_pages(data_dir, "harvest"):
        for position, record in enumerate(page.iterfind("{*}ListRecords/{*}record")):
            if (
                preprint := record.find("{*}metadata/{*}preprint")
            ) is None or not file_filter(file):
                continue
            tags = "id title abstract - created categories submitter comments journal-ref report-no"
            paper = {tag: preprint.findtext("{*}" + tag) for tag in tags.split()}
            paper["-"] = parse_date(record.findtext("{*}header/{*}datestamp"))
            paper["created"] = parse_date(paper["created"])
            aliases = {"-": "updated", "created": "published"}
            columns = {
                aliases.get(tag, tag.replace("-", "_")): text
                for tag, text in paper.items()
            }
            yield (file["file_name"], position), columns, preprint


def apply_harvest(
    data_dir: str, papers: list[dict], file_filter=bool
) -> dict[str, dict]:
    papers_by_id = {paper["id"]: paper for paper in papers}
    for _, paper, _ in read_harvest_records(data_dir, file_filter):
        if paper["id"]:
            existing = papers_by_id.get(paper["id"], paper)
            papers_by_id[paper["id"]] = paper | {
                key: existing[key] for key in ("published", "submitter")
            }
    return papers_by_id


def read_feed_entries(data_dir: str, updated_after: date) -> Iterator[tuple]:
    """Yield (category, entry id, paper id, version, updated, authors) by file name and position."""
    for file, page in sorted(
        read_xml_pages(data_dir, "feed/.*"), key=lambda item: item[0]["file_name"]
    ):
        for entry in page.iterfind("{*}entry"):
            link = entry.findtext("{*}id", "")
            updated = parse_instant(entry.findtext("{*}updated"))
            if "/abs/" in link and updated and updated.date() > updated_after:
                paper_id, version = regex.search(r"/abs/(.*?)(v[0-9]+)?$", link).groups(
                    "1"
                )
                authors = [
                    name.text or "" for name in entry.iterfind("{*}author/{*}name")
                ]
                yield file["folder"][
                    5:
                ], link, paper_id, version.upper(), updated, authors


def read_papers_with_text(data_dir: str) -> dict[str, dict]:
    papers = read_table_rows(data_dir, "papers")
    return {
        row["id"]: row for row in papers if None not in (row["title"], row["abstract"])
    }


def words(paper: dict) -> list[str]:
    text = " ".join(paper[name] or "" for name in ("title", "abstract", "categories"))
    return regex.findall("[a-z0-9_]+", text.lower())


def tokens(paper: dict) -> list[str]:
    return [word for word in words(paper) if word not in default_stop_words()]


@cache
def bucket(token: str) -> int:
    """Return the low 15 bits of the token's 32-bit x86 MurmurHash3 with seed 42."""

    def mul32(value: int, factor: int) -> int:
        return value * factor & 0xFFFFFFFF

    def rotl32(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) & 0xFFFFFFFF

    data, state = token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= mul32(
            rotl32(mul32(int.from_bytes(block, "little"), 0xCC9E2D51), 15), 0x1B873593
        )
        if len(block) == 4:
            state = rotl32(state, 13) * 5 + 0xE6546B64 & 0xFFFFFFFF
    state ^= len(data)
    state = mul32(state ^ state >> 16, 0x85EBCA6B)
    state = mul32(state ^ state >> 13, 0xC2B2AE35)
    return (state ^ state >> 16) & 0x7FFF


def bucket_counts(papers: dict[str, dict]) -> dict[str, Counter]:
    return {
        paper_id: Counter(map(bucket, tokens(paper)))
        for paper_id, paper in papers.items()
    }


def idf(counts: dict[str, Counter]) -> dict:
    doc_freq = Counter(term for document in counts.values() for term in document)
    return {
        term: math.log((len(counts) + 1) / (df + 1)) for term, df in doc_freq.items()
    }


def scaled_weights(
    training_papers: dict[str, dict], papers: dict[str, dict]
) -> list[tuple]:
    """Return (paper id, bucket, scaled TF-IDF weight) for `papers`, fitted on `training_papers`."""
    counts = bucket_counts(training_papers)
    idf_by_term = idf(counts)
    weights_by_term = defaultdict(list)
    for document in counts.values():
        for term, tf in document.items():
            weights_by_term[term].append(tf * idf_by_term[term])
    stddev = {}
    for term, values in weights_by_term.items():
        mean, n_zeros = sum(values) / len(counts), len(counts) - len(values)
        sum_of_squares = (
            sum((value - mean) ** 2 for value in values) + n_zeros * mean**2
        )
        stddev[term] = math.sqrt(sum_of_squares / max(len(counts) - 1, 1))
    return [
        (paper_id, term, tf * idf_by_term[term] / stddev[term])
        for paper_id, document in bucket_counts(papers).items()
        for term, tf in document.items()
        if stddev.get(term)
    ]


def top_k_spectral_energy(weights: list[tuple], k: int) -> float:
    """Sum the k largest squared singular values of a matrix in coordinate (COO) format."""
    if not weights:
        return 0.0
    keys, terms, values = zip(*weights)
    rows, columns = (
        np.unique(labels, return_inverse=True)[1] for labels in (keys, terms)
    )
    matrix = np.zeros((rows.max() + 1, columns.max() + 1))
    matrix[rows, columns] = values
    return np.linalg.eigvalsh(matrix @ matrix.T)[-k:].sum()


def between_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(
        len(cluster) * ((cluster.mean(0) - points.mean(0)) ** 2).sum()
        for cluster in clusters
    )


def best_kmeans_sum_of_squares(points: np.ndarray, k: int, n_runs: int = 10) -> float:
    """Return the best between-cluster sum of squares over several converged k-means++ runs."""
    rng, best = np.random.default_rng(0), 0.0
    for _ in range(n_runs):
        centroids = []
        sq_distances = np.full(len(points), 1e300 / len(points))
        while len(centroids) < k and sq_distances.any():
            centroids.append(
                points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
            )
            sq_distances = np.minimum(
                sq_distances, ((points - centroids[-1]) ** 2).sum(1)
            )
        labels, previous_labels = 0, 1
        while not np.array_equal(labels, previous_labels):
            means = np.array(centroids)
            previous_labels = labels
            labels = ((means**2).sum(1) - 2 * points @ means.T).argmin(1)
            centroids = [points[labels == label].mean(0) for label in np.unique(labels)]
        best = max(best, between_cluster_sum_of_squares(points, labels))
    return best


def is_valid_vector(vector: list | None) -> bool:
    is_complete = vector is not None and len(vector) == 100 and None not in vector
    return is_complete and all(map(math.isfinite, vector)) and any(vector)


def extract_english_terms(text: str | None, extra_stop_word: str = "") -> list[str]:
    normalized = regex.sub(r"'s(?![\p{L}\p{Nd}])", "", (text or "").lower())
    raw_words = regex.findall(r"[\p{L}\p{Nd}]+", normalized)
    return [
        stem(word)
        for word in raw_words
        if word not in {*ENGLISH_STOP_WORDS, extra_stop_word}
    ]


def tokenize_paper_queries(data_dir: str) -> dict[int, list[str]]:
    return {
        request["request_id"]: extract_english_terms(request["query_text"], "undefined")
        for request in read_table_rows(data_dir, "search_requests")
        if request["endpoint"] == "papers"
    }


@cache
def field_terms(data_dir: str, field: str) -> dict[str, Counter]:
    """Return each paper's term counts for a field, omitting papers with no terms."""
    counts = {
        paper_id: Counter(
            [paper_id] if field == "paper_id" else extract_english_terms(paper[field])
        )
        for paper_id, paper in read_papers_with_text(data_dir).items()
    }
    return {paper_id: terms for paper_id, terms in counts.items() if terms}


def search_papers(data_dir: str, paper_filter=lambda paper: True) -> list[tuple]:
    """Return (request id, rank, paper id, score, total hits) for each request's top ten hits."""
    papers = read_papers_with_text(data_dir)

    @cache
    def score_term(term: str) -> Counter:
        prefix_matches = (
            key
            for key in papers
            if papers[key]["title"].strip(" ").lower().startswith(term)
        )
        scores = Counter(dict.fromkeys(prefix_matches, 1.0))
        for field, boost in (("title", 3), ("abstract", 2), ("categories", 1)):
            counts = field_terms(data_dir, field)
            matches = {key: terms for key, terms in counts.items() if term in terms}
            term_idf = math.log(
                1 + (len(counts) - len(matches) + 0.5) / (len(matches) + 0.5)
            )
            total_terms = sum(terms.total() for terms in counts.values())
            for key, terms in matches.items():
                length_norm = 1.2 * (
                    0.25 + 0.75 * terms.total() * len(counts) / total_terms
                )
                scores[key] += (
                    boost * term_idf * 2.2 * terms[term] / (terms[term] + length_norm)
                )
        return scores

    rows = []
    for request_id, terms in tokenize_paper_queries(data_dir).items():
        hits = [
            (key, sum(score_term(term)[key] for term in terms))
            for key, paper in papers.items()
            if terms
            and paper_filter(paper)
            and all(key in score_term(term) for term in terms)
        ]
        hits.sort(key=lambda hit: (-round(hit[1], 6), hit[0]))
        rows += [
            (request_id, rank, *hit, len(hits)) for rank, hit in enumerate(hits[:10], 1)
        ]
    return rows


def segment_searches_by_longest_match(
    data_dir: str, known_words: frozenset[str]
) -> list[list[str]]:
    """Tokenize each logged search, segmenting Han runs by forward maximum matching."""
    searches = []
    for event in read_table_rows(data_dir, "activity_logs"):
        query = (parse_json_object(event["details"]) or {}).get("search_query")
        if isinstance(query, list):
            query = " ".join(str(part) for part in query if part is not None)
        is_search = event["action"] in ("full_search", "full_search_ai")
        if is_search and isinstance(query, str) and query:
            searches.append(
                regex.findall(r"\p{Han}+|(?:(?!\p{Han})[\p{L}\p{Nd}])+", query.lower())
            )
    counts = Counter(run for runs in searches for run in runs)
    candidates = known_words | {run for run, n in counts.items() if n >= 2}
    dictionary = [word for word in candidates if regex.fullmatch(r"\p{Han}{2,4}", word)]
    dictionary += [word for word in known_words if regex.fullmatch(r"\p{Han}", word)]
    word_pattern = regex.compile(
        f"({'|'.join(sorted(dictionary, key=len, reverse=True))})"
    )
    return [
        [word for run in runs for word in word_pattern.split(run) if word]
        for runs in searches
    ]


def segment_searches_by_likelihood(data_dir: str) -> list[list[str]]:
    """Extract keywords per search phrase, segmenting Han runs into the likeliest lexicon words."""
    frequency, stop_words = Counter(), set()
    for entry in read_table_rows(data_dir, "word_lexicon"):
        word = (entry["word"] or "").strip().lower()
        stop_words.update([word] if entry["is_stop"] else [])
        if regex.search(r"\p{Han}", word):
            frequency[word] = max(frequency[word], entry["frequency"] or 0, 1)
    total = frequency.total() or 1

    @cache
    def segment(run: str) -> list[str]:
        best = {len(run): (0, "")}
        for start in reversed(range(len(run))):
            substrings = (run[start : start + n] for n in range(9, 0, -1))
            candidates = [
                (frequency[w], len(w), f" {w} ") for w in substrings if w in frequency
            ]
            paths = [
                (
                    round(math.log(total / count) * 1e6) + best[start + n][0],
                    w + best[start + n][1],
                )
                for count, n, w in [*candidates, (0.5, 1, run[start])]
            ]
            best[start] = min(paths, key=lambda path: path[0])
        return best[0][1].split()

    searches = []
    phrases = (row["query_text"] for row in read_table_rows(data_dir, "search_phrases"))
    for phrase in filter(None, phrases):
        text = regex.sub(
            "[ａ-ｚ０-９]", lambda match: normalize("NFKC", match[0]), phrase.lower()
        )
        runs = regex.findall(r"\p{Han}+|(?:(?!\p{Han})[\p{L}\p{Nd}])+", text)
        words = (word for run in runs for word in segment(run))
        searches.append(
            [word for word in words if word not in stop_words and not word.isdecimal()]
        )
    return searches


def build_adjacency(edges) -> dict[str, set]:
    graph = defaultdict(set)
    for source, target, *_ in edges:
        graph[source].add(target)
        graph[target].add(source)
    return dict(graph)


def shortest_paths(graph: dict[str, set], source: str) -> tuple[dict, Counter]:
    """Return the distance and shortest-path count for each reachable vertex, in BFS order."""
    distance = {source: 0}
    n_paths = Counter([source])
    queue = [source]
    for vertex in queue:
        for neighbour in graph[vertex]:
            if neighbour not in distance:
                distance[neighbour] = distance[vertex] + 1
                queue.append(neighbour)
            if distance[neighbour] == distance[vertex] + 1:
                n_paths[neighbour] += n_paths[vertex]
    return distance, n_paths


def unnormalized_betweenness(graph: dict[str, set], sources) -> dict[str, float]:
    """Return each vertex's unnormalized betweenness centrality over paths from `sources`."""
    betweenness = dict.fromkeys(graph, 0.0)
    for source in sources:
        distance, n_paths = shortest_paths(graph, source)
        dependency_per_path = {}
        for vertex in list(distance)[:0:-1]:
            successors = (v for v in graph[vertex] if distance[v] > distance[vertex])
            dependency_per_path[vertex] = sum(
                1 / n_paths[v] + dependency_per_path[v] for v in successors
            )
            betweenness[vertex] += n_paths[vertex] * dependency_per_path[vertex]
    return betweenness


def parse_json_object(value) -> dict | None:
    """Return a JSON object from a dict, string or bytes, or None if the value is not one."""
    with suppress(ValueError):
        parsed = json.loads(value) if isinstance(value, str | bytes) else value
        return parsed if isinstance(parsed, dict) else None


def read_ordered_changes(data_dir: str, topic: str) -> Iterator[tuple[bool, dict]]:
    """Yield (is_delete, changed row) for each CDC message in a topic, oldest first."""
    messages = [
        row
        for row in read_table_rows(data_dir, "change_messages")
        if row["topic"] == topic
    ]
    for message in sorted(
        messages, key=lambda m: (m["timestamp"], m["partition"], m["offset"])
    ):
        payload = (parse_json_object(message["value"]) or {}).get("payload") or {}
        is_delete = payload.get("op") == "d"
        if isinstance(row := payload.get("before" if is_delete else "after"), dict):
            yield is_delete, row
