"""Brute-force reference searches that evaluate each request against every candidate search row."""

import math
from collections import Counter, defaultdict

from numpy import float32

from tests.brute import register, text
from tests.brute.register import ENTITY_KINDS, TYPE_TABLES, group_by
from tests.brute.text import (
    analyse,
    clause_matches,
    commas,
    positive_lexemes,
    window_rank,
)

WORD_KINDS = ("word", "hword", "hword_part")


def row_sort_key(row):
    keys = (
        "objectid",
        "regioncode",
        "fulladdress",
        "geocoder_text",
        "fts",
        "record_json",
    )
    return (
        len(row["fulladdress"]),
        row["id_"] is None,
        row["id_"],
        *(row[key] for key in keys),
    )


def hit_order(hit):
    return hit["rank"] is None, hit["rank"], *row_sort_key(hit)


def min_objectid(rows):
    return min((row["objectid"] for row in rows), default=None)


def top_entities(hits, length):
    best_hits = [group[0] for group in group_by(hits, "objectid").values()]
    return [
        hit | {"place": position} for position, hit in enumerate(best_hits[:length], 1)
    ]


def is_one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:] or a[1::-1] + a[2:] == b


def density_distance(clauses, vector):
    matched_clauses = [
        atoms for atoms in clauses.values() if clause_matches(atoms, vector)
    ]
    lexeme_sets = [
        lexemes for lexemes in map(positive_lexemes, matched_clauses) if lexemes
    ]
    terms = sorted((p, x) for x in set().union(*lexeme_sets) for p in vector.get(x, []))

    def is_cover(span):
        return any(lexemes <= {lexeme for _, lexeme in span} for lexemes in lexeme_sets)

    score, cover_counts = 0.0, Counter()
    for span in (
        terms[i:j] for i in range(len(terms)) for j in range(i + 1, len(terms) + 1)
    ):
        if is_cover(span) and not is_cover(span[1:]) and not is_cover(span[:-1]):
            key = tuple(lexeme for _, lexeme in span)
            cover_counts[key] += 1
            score += (
                0.1
                * len(span)
                / (2 + span[-1][0] - span[0][0] - len(span))
                / cover_counts[key] ** 2
            )
    return math.pi**2 / 6 / score if score else math.inf


class Searcher:
    def __init__(self, tables, all_tokens=False):
        self.tables, self.all_tokens = tables, all_tokens
        self.stop = register.stop_words(tables)
        self.rows = register.search_rows(tables, all_tokens=all_tokens)
        self.holding = defaultdict(list)
        for row in self.rows:
            for lexeme in row["vector"]:
                self.holding[lexeme].append(row)
        self.requests = [
            (
                request,
                {"request_id": request["request_id"]},
                self.parse(request["request_text"]),
            )
            for request in tables["address_requests"]
        ]

    def parse(self, query_text):
        return text.parse(query_text, self.stop, self.all_tokens)

    def matching(self, atoms):
        posting_lists = [
            self.holding.get(lexeme, []) for lexeme in positive_lexemes(atoms)
        ]
        candidates = min(posting_lists, key=len, default=self.rows)
        return [row for row in candidates if clause_matches(atoms, row["vector"])]

    def hits(self, clauses):
        rows, ranks = {}, defaultdict(list)
        for atoms in clauses.values():
            for row in self.matching(atoms):
                rows[id(row)] = row
                if lexemes := positive_lexemes(atoms):
                    ranks[id(row)].append(window_rank(lexemes, row["vector"]))
        ranked = (
            row | {"rank": min(ranks[key], default=None)} for key, row in rows.items()
        )
        return sorted(ranked, key=hit_order)

    def search(self, query_text, regions=None):
        hits = self.hits(self.parse(query_text))
        hits = [hit for hit in hits if regions is None or hit["regioncode"] in regions]
        return [hit | {"place": position} for position, hit in enumerate(hits, 1)]

    @staticmethod
    def answer(hits):
        return (hits[0] if hits else {}) | {"matched": bool(hits)}

    def match_addresses(self):
        return [
            self.answer(self.hits(clauses)) | key for _, key, clauses in self.requests
        ]

    def match_in_region(self):
        for request, key, clauses in self.requests:
            region = register.region(request["regioncode"])
            hits = [
                hit for hit in self.hits(clauses) if region in (None, hit["regioncode"])
            ]
            yield self.answer(hits) | key | {"searched_region": region}

    def top_candidates(self):
        for _, key, clauses in self.requests:
            yield from (hit | key for hit in top_entities(self.hits(clauses), 5))

    def search_by_density(self):
        for _, key, clauses in self.requests:
            hits = [
                hit
                | {"distance": float(float32(density_distance(clauses, hit["vector"])))}
                for hit in self.hits(clauses)
            ]
            hits.sort(key=lambda hit: (hit["distance"], row_sort_key(hit)))
            position = 1
            for distance, group in group_by(hits, "distance").items():
                representative = (
                    group[0] if distance < math.inf else {"distance": distance}
                )
                yield representative | key | {
                    "hit_count": len(group),
                    "place": position,
                }
                position += len(group)

    def parse_requests(self):
        levels = register.address_levels(self.tables)
        return [
            levels.get(hit.get("objectid"), {}) | hit for hit in self.match_addresses()
        ]

    def requests_by_address(self):
        matches = zip(self.tables["address_requests"], self.match_addresses())
        ranked = [
            request | hit for request, hit in matches if hit.get("rank") is not None
        ]
        for group in group_by(ranked, "objectid").values():
            first = min(group, key=lambda hit: hit["request_id"])
            yield first | {
                "request_count": len(group),
                "spelling_count": len({hit["request_text"] for hit in group}),
                "first_request_id": first["request_id"],
                "first_received": min(hit["received_at"] for hit in group),
                "last_received": max(hit["received_at"] for hit in group),
            }

    def match_accuracy(self):
        daily_counts = defaultdict(Counter)
        for request, hit in zip(
            self.tables["address_requests"], self.match_addresses()
        ):
            if (chosen_id := request["chosen_objectid"]) is not None:
                counts = daily_counts[request["received_at"].date()]
                counts["confirmed_count"] += 1
                counts["right_count"] += hit.get("objectid") == chosen_id
                counts["wrong_count"] += hit.get("objectid", chosen_id) != chosen_id
                counts["unmatched_count"] += not hit["matched"]
        return [{"day": day, **counts} for day, counts in daily_counts.items()]

    def search_hit_counts(self):
        for _, key, clauses in self.requests:
            active_flags = [hit["isactive"] for hit in self.hits(clauses)]
            yield key | {
                "hit_count": len(active_flags),
                "active_hit_count": sum(active_flags),
            }

    def search_all_words(self):
        for _, key, clauses in self.requests:
            if text.is_plain_query(clauses):
                for region, hits in group_by(self.hits(clauses), "regioncode").items():
                    ids = [hit["objectid"] for hit in hits]
                    id_bounds = {"min_objectid": min(ids), "max_objectid": max(ids)}
                    yield key | id_bounds | {
                        "regioncode": region,
                        "hit_count": len(ids),
                    }

    def search_alternatives(self):
        for _, key, clauses in self.requests:
            seen = set()
            for clause_no, atoms in clauses.items() if len(clauses) > 1 else ():
                rows = self.matching(atoms)
                yield key | {
                    "clause_no": clause_no,
                    "clause_hits": len(rows),
                    "added_hits": len(set(map(id, rows)) - seen),
                    "min_objectid": min_objectid(rows),
                }
                seen.update(map(id, rows))

    def search_exclusions(self):
        for _, key, clauses in self.requests:
            positive_clauses = {
                no: [a for a in atoms if not a.negated] for no, atoms in clauses.items()
            }
            if positive_clauses != clauses:
                hits = self.hits(clauses)
                yield key | {
                    "hit_count": len(hits),
                    "excluded_count": len(self.hits(positive_clauses)) - len(hits),
                    "min_objectid": min_objectid(hits),
                }

    def search_phrases(self):
        for _, key, clauses in self.requests:
            for atom in (
                atom for atoms in clauses.values() for atom in atoms if atom.phrase
            ):
                rows = self.matching([atom._replace(negated=False)])
                yield key | {
                    "atom_no": atom.atom_no,
                    "phrase_hits": len(rows),
                    "word_hits": len(
                        self.matching([atom._replace(negated=False, phrase=False)])
                    ),
                    "min_objectid": min_objectid(rows),
                }

    def stream_search_misses(self):
        hourly_counts = defaultdict(Counter)
        for request, _, clauses in self.requests:
            event_time = request["requested_at"] or request["received_at"]
            counts = hourly_counts[
                event_time.replace(minute=0, second=0, microsecond=0)
            ]
            counts["request_count"] += 1
            counts["empty_count"] += not clauses
            counts["miss_count"] += bool(clauses) and not self.hits(clauses)
            counts["late_count"] += (
                request["received_at"] - event_time
            ).total_seconds() > 3600
        return [
            {"hour_start": hour, **counts} for hour, counts in hourly_counts.items()
        ]

    def plain_requests(self):
        for _, key, clauses in self.requests:
            if text.is_plain_query(clauses):
                yield key, clauses, positive_lexemes(*clauses.values())

    def match_partial(self):
        for key, clauses, lexemes in self.plain_requests():
            if len(lexemes) < 3 or self.hits(clauses):
                continue
            hits = []
            for row in (
                row
                for lexeme in list(lexemes)[:2]
                for row in self.holding.get(lexeme, [])
            ):
                missing_lexemes = lexemes - row["vector"].keys()
                if len(missing_lexemes) == 1:
                    rank = window_rank(lexemes - missing_lexemes, row["vector"])
                    hits.append(
                        row | {"rank": rank, "dropped_lexeme": missing_lexemes.pop()}
                    )
            yield min(hits, key=hit_order, default={}) | key

    def match_former_names(self):
        historical_lexemes = defaultdict(set)
        postings = defaultdict(set)
        for obj in self.tables["address_objects"]:
            historical_lexemes[obj["objectid"]].update(analyse(obj["name"], self.stop))
        for row_index, row in enumerate(self.rows):
            for lexeme in set(row["vector"]).union(
                *(historical_lexemes[id_] for id_ in row["path"])
            ):
                postings[lexeme].add(row_index)
        for key, _, lexemes in self.plain_requests():
            rows = (
                self.rows[i] for i in set.intersection(*(postings[x] for x in lexemes))
            )
            hits = [
                row | {"former_lexemes": len(lexemes - row["vector"].keys())}
                for row in rows
            ]
            hits.sort(
                key=lambda r: (
                    r["former_lexemes"],
                    row_sort_key(r)[:4],
                    r["fulladdress"],
                )
            )
            yield self.answer(hits) | key

    def unknown_request_terms(self):
        occurrences = []
        for _, key, clauses in self.requests:
            unknown = (
                set().union(*map(positive_lexemes, clauses.values()))
                - self.holding.keys()
            )
            occurrences += [
                key | {"lexeme": lexeme, "sole": len(unknown) == 1}
                for lexeme in unknown
            ]
        for lexeme, group in group_by(occurrences, "lexeme").items():
            yield {
                "lexeme": lexeme,
                "request_count": len(group),
                "sole_count": sum(occurrence["sole"] for occurrence in group),
                "first_request_id": min(
                    occurrence["request_id"] for occurrence in group
                ),
            }

    def typo_corrections(self):
        for typo in (row["lexeme"] for row in self.unknown_request_terms()):
            if len(typo) >= 5 and not set(typo) & set("0123456789"):
                candidates = sorted(
                    lexeme for lexeme in self.holding if is_one_edit_apart(typo, lexeme)
                )
                correction = max(
                    candidates,
                    key=lambda lexeme: len(self.holding[lexeme]),
                    default=None,
                )
                yield {
                    "lexeme": typo,
                    "correction": correction,
                    "correction_rows": correction and len(self.holding[correction]),
                    "candidate_count": len(candidates),
                }

    def match_with_typos(self):
        corrections = {
            r["lexeme"]: r["correction"]
            for r in self.typo_corrections()
            if r["correction"]
        }

        def correct_atom(atom):
            terms = [
                (offset, corrections.get(lexeme, lexeme))
                for offset, lexeme in atom.terms
            ]
            return atom if atom.negated else atom._replace(terms=terms)

        for _, key, clauses in self.requests:
            corrected = (
                set().union(*map(positive_lexemes, clauses.values()))
                & corrections.keys()
            )
            hits = self.hits(
                {no: list(map(correct_atom, atoms)) for no, atoms in clauses.items()}
            )
            yield self.answer(hits) | key | {"corrected_count": len(corrected)}

    def build_postings(self):
        for row in self.rows:
            for lexeme, positions in row["vector"].items():
                yield row | {
                    "lexeme": lexeme,
                    "positions": commas(positions),
                    "occurrences": len(positions),
                }

    def lexeme_frequencies(self):
        for lexeme, rows in self.holding.items():
            yield {
                "lexeme": lexeme,
                "row_count": len(rows),
                "occurrences": sum(len(row["vector"][lexeme]) for row in rows),
                "region_count": len({row["regioncode"] for row in rows}),
                "row_share": len(rows) / len(self.rows),
            }

    def index_size_by_setting(self):
        settings = {
            "standard": lambda row: row["vector"],
            "no_stop_list": lambda row: analyse(row["names"], ()),
            "all_tokens": lambda row: analyse(row["names"], self.stop, all_tokens=True),
            "no_stemming": lambda row: analyse(row["names"], self.stop, stemming=False),
            "with_type_words": lambda row: analyse(row["fulladdress"], self.stop),
        }
        for setting, build_vector in settings.items():
            vectors = [build_vector(row) for row in self.rows]
            yield {
                "setting": setting,
                "lexeme_count": len(set().union(*vectors)),
                "posting_count": sum(map(len, vectors)),
                "position_count": sum(
                    len(positions) for v in vectors for positions in v.values()
                ),
                "empty_rows": vectors.count({}),
            }

    def request_tokens(self):
        for request, key, _ in self.requests:
            for token_no, (token, kind) in enumerate(
                text.tokens(request["request_text"]), 1
            ):
                yield key | {"token_no": token_no, "token": token, "kind": kind}

    def term_vectors(self):
        for request, key, _ in self.requests:
            vector = analyse(request["request_text"], self.stop)
            yield key | {
                "fts": text.format_tsvector(vector),
                "lexeme_count": len(vector),
            }

    def query_terms(self):
        for _, key, clauses in self.requests:
            for atom in (atom for atoms in clauses.values() for atom in atoms):
                for offset, lexeme in atom.terms:
                    yield key | atom._asdict() | {
                        "term_offset": offset,
                        "lexeme": lexeme,
                    }

    def stop_list(self):
        for word in self.stop:
            lines = self.tables["stop_words"]
            list_names = [
                r["list_name"]
                for r in lines
                if r["line"].strip(" \t\r\n").lower() == word
            ]
            yield {
                "word": word,
                "line_count": len(list_names),
                "list_names": commas(sorted(set(list_names))),
            }

    def stem_vocabulary(self):
        names = (
            row[column]
            for table, column, *_ in ENTITY_KINDS.values()
            for row in self.tables[table]
        )
        counts = Counter(
            t for name in names for t, kind in text.tokens(name) if kind in WORD_KINDS
        )
        return [
            {"token": t, "lexeme": text.stem(t), "occurrences": n}
            for t, n in counts.items()
        ]

    def stop_list_gaps(self):
        types_by_token = defaultdict(set)
        for table in TYPE_TABLES:
            for row in self.tables[table]:
                for token, kind in text.tokens(row["name"]) + text.tokens(
                    row["shortname"]
                ):
                    if kind in WORD_KINDS and token not in self.stop:
                        types_by_token[token].add((table, row["id_"]))
        request_counts = Counter(
            token for _, token in group_by(self.request_tokens(), "request_id", "token")
        )
        for token, type_keys in types_by_token.items():
            yield {
                "token": token,
                "type_count": len(type_keys),
                "request_count": request_counts[token],
            }

    def unsearchable_names(self):
        for version in register.current_versions(self.tables):
            if not analyse(version["name"], self.stop):
                kinds = {kind for _, kind in text.tokens(version["name"])}
                reason = "dropped_kinds" if kinds == {"other"} else "stop_words"
                yield version | {"reason": reason if kinds else "no_tokens"}
