"""The token index finds the same rules as brute-force matching of every rule against every URL. URLs are synthetic."""

import random
import re

from cupel.llm.urls import (
    RULE_SCHEMA,
    find_candidate_rules,
    apply_url_rules,
    build_site_rules,
)
from tests.support import assert_rows, create_df


def fits(pattern: str, address: str) -> bool:
    wildcards = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|^|$)"}
    regex = "".join(
        wildcards.get(char, re.escape(char)) for char in pattern.removeprefix("||")
    )
    label_starts = [
        0,
        *(dot.end() for dot in re.finditer(r"\.", address.split("/")[0])),
    ]
    starts = label_starts if pattern.startswith("||") else range(len(address) + 1)
    return any(re.compile(regex).match(address, start) for start in starts)


def test_random_rules_match_brute_force(either):
    rng = random.Random(0)

    def generate_string(parts: list[str], max_parts: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(2, max_parts)))

    url_parts = ["ab", "b", "c1", ".", "-", "(", "\\"]
    urls = [
        (generate_string(url_parts, 6), "/" + generate_string([*url_parts, "/"], 5))
        for _ in range(300)
    ] * 2
    patterns = [
        rng.choice(["", "||"]) + generate_string([*url_parts, "/", "*", "^"], 6)
        for _ in range(150)
    ]
    rules = [
        (f"r{n:03}", text, n % 3 == 0, ["allow", "block"][n % 2], len(text))
        for n, text in enumerate(patterns)
    ]

    def find_best_match(host: str, path: str) -> tuple:
        matches = [
            (priority, verdict, name)
            for name, pattern, host_only, verdict, priority in rules
            if fits(pattern, host if host_only else host + path)
        ]
        _, verdict, name = max(matches, default=(0, "allow", None))
        return name, verdict

    pages = create_df(
        either,
        [(f"http://{host}{path}?q", "old") for host, path in urls],
        "url string, verdict string",
    )
    invalid_rules = [("x", None, None, "block", 99), ("y", "*", None, None, 99)]
    result_df = apply_url_rules(
        pages, create_df(either, rules * 2 + invalid_rules, RULE_SCHEMA)
    )
    assert_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [(*url, *find_best_match(*url)) for url in urls],
    )


def test_candidate_rules_are_selected_by_rare_tokens(spark):
    addresses = create_df(
        spark, [(f"www.site{i}.com/news/",) for i in range(200)], "address string"
    )
    rules = build_site_rules(
        spark, [("block", f"site{i}.com/news/") for i in range(100, 400)]
    )
    assert_rows(
        find_candidate_rules(addresses, rules).select("token"),
        [(f"site{i}",) for i in range(100, 200)],
    )
