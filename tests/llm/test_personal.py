"""The personal data here is made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np

from chordstats.llm.personal import KINDS, fit_personal, pattern_spans, personal_data
from chordstats.llm.skipchain import SkipChainModel, Tokens

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def by_plain_patterns(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.sub("[^0-9]", "", match[0])]
            luhn = sum(digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4) for i, digit in enumerate(reversed(digits))) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(part) < 256 for part in match[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn or kind == 3 and 9 <= len(digits) <= 15):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_spans_equal_plain_patterns():
    rng, found = random.Random(2), 0
    alphabets = ["0123456789", "0123456789. -+", "a@.b+-(", "é @.1+"]
    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(50)))
        assert pattern_spans(text) == by_plain_patterns(text)
        found += bool(pattern_spans(text))
    assert found > 1000


def test_messages_give_exact_probabilities_without_loops():
    rng = np.random.default_rng(4)
    model = SkipChainModel(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)), 1.3)
    tokens = Tokens(np.array([[0, 1], [2, -1], [3, 4], [5, -1], [1, 2]]), np.array([(0, 1), (1, 2)]), np.array([(0, 3), (3, 4)]))
    exact, evidence = np.zeros((5, 3)), model.evidence(tokens.features)
    for labels in product(range(3), repeat=5):
        score = sum(evidence[i, label] for i, label in enumerate(labels))
        score += sum(model.follows[labels[a], labels[b]] for a, b in tokens.chain)
        score += sum(model.agrees * (labels[a] == labels[b]) for a, b in tokens.alike)
        exact[np.arange(5), labels] += np.exp(score)
    assert np.allclose(model.probabilities(tokens), exact / exact.sum(1, keepdims=True), atol=1e-4)


def examples(rng, size):
    def digits(n):
        return "".join(rng.choice("0123456789") for _ in range(n))
    for i in range(size):
        yield i, (f"Call +1 ({digits(3)}) 555-{digits(4)} or write to name.{digits(2)}@mail.example.com, item {digits(8)} "
                  f"from {rng.randrange(256)}.{rng.randrange(256)}.7.1 costs {digits(2)}.")


def test_look_alikes_are_added(documents):
    known = documents(examples(random.Random(5), 400))
    model = fit_personal(known)
    rest = " and the other words of the text go on for a while. "
    texts = {1: "Ring +1 (743) 555-3824." + rest + "Again: 743-555-3824", 2: "Order 743-555-3824 came." + rest, 3: None, 4: "",
             5: rest, 6: rest, 7: "é +1 (743) 555-3824"}
    found = {row.doc_id: row for row in personal_data(documents(texts.items()), model).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts.items():
        base, row = pattern_spans(text or ""), found[doc_id]
        written = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in base]
        assert row.base_sha256 == sha256(",".join(written).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(kind == k for _, kind, _ in base) for k in range(4)]
        again = [f"phone:{text.index('743-')}:{len(text)}"] if doc_id == 1 else []
        assert row.spans == ",".join(written + again)


def test_nothing_to_learn_from(documents):
    plain = documents([(1, "no data"), (2, None)])
    assert fit_personal(plain) is None
    assert [row.spans for row in personal_data(plain, None).collect()] == ["", ""]
    assert fit_personal(documents([])) is None
