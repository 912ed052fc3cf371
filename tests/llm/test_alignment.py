import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from walletscope.llm import alignment

STOCK = ["the", "tion", " ", "  ", " ", " ", ",", "Ø", "ß", "n", "\n", "1", "99", "𝄞", "zz", "'s", "\t", "A", "梦", "_", "é"]


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(*alignment.read_tokenizers())


@pytest.fixture(scope="module")
def plain_groups():
    """Groups of a text, [(first ids, second ids)], from the ids that both libraries return for all of it."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    spelled = alignment.Aligner(*alignment.read_tokenizers())

    def groups(text):
        if not text:
            return []
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        if b"".join(map(spelled.a_bytes.get, a)) != (" " + text).encode():
            return []
        if b"".join(map(spelled.b_bytes.get, b)) != (" " + text).encode():
            return []
        found, own, other, ahead = [], [], [], 0
        b = iter(b)
        for i in a:
            own.append(i)
            ahead += len(spelled.a_bytes[i])
            while ahead > 0:
                j = next(b)
                other.append(j)
                ahead -= len(spelled.b_bytes[j])
            if ahead == 0:
                found.append((own, other))
                own, other = [], []
        return found

    return groups


def told(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def linked(groups):
    return Counter(i << 32 | j for a, b in groups for i in a for j in b)


def check(found, groups):
    assert found.groups == told(groups)
    assert (found.n_a, found.n_b, found.n_groups) == (
        sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
    assert dict(zip(list(found.pairs), list(found.links))) == linked(groups)
    assert found.n_links == sum(linked(groups).values())


def made_up_text(rng):
    return "".join(rng.choices(STOCK, k=rng.randint(0, 40)))


def test_groups_equal_those_of_the_whole_text(aligner, plain_groups):
    rng = random.Random(6)
    texts = [None, "", " ", "  a", "<|endoftext|> </s>", "▁a b", "a▁ b", "= \r\n =", "\x00"]
    texts += [made_up_text(rng) for _ in range(2_000)]
    for text, (same, found) in zip(texts, aligner.texts(texts), strict=True):
        check(found if same else alignment.NOTHING, plain_groups(text))


def test_fragments_compose_in_any_order(aligner, plain_groups):
    rng = random.Random(7)
    for _ in range(300):
        text = made_up_text(rng) + rng.choice(["", "", "▁"]) + made_up_text(rng) + "x"
        body, size = (" " + text).encode(), rng.randint(1, 60)
        parts = [alignment.fragment(aligner, body[i:i + size]) for i in range(0, len(body), size)]
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at:at + 2] = [alignment.composed(aligner, *parts[at:at + 2])]
        check(alignment.finished(aligner, parts[0]), plain_groups(text))


def test_rows_and_support_equal_a_plain_count(spark, plain_groups, monkeypatch):
    monkeypatch.setattr(alignment, "PIECE", 300)
    monkeypatch.setattr(alignment, "FAN", 3)
    rng = random.Random(8)
    texts = [None, "", "a b", "a b", "one▁two"] + [made_up_text(rng) for _ in range(40)]
    texts += ["".join(made_up_text(rng) for _ in range(200)), "endless" * 900]
    rows = [(i if i > 5 else None, text, "kept out") for i, text in enumerate(texts)]
    docs = alignment.numbered(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    aligned = alignment.align(docs, alignment.read_tokenizers()).cache()
    text_of = {r.row: r.text for r in docs.collect()}
    groups = {row: plain_groups(text) for row, text in text_of.items()}
    assert aligned.count() == len(texts)
    for row in aligned.collect():
        check(row, groups[row.row])
    support = Counter(pair for own in groups.values() for pair in linked(own))
    most = {}
    for pair, n in support.items():
        most[pair >> 32] = max(n, most.get(pair >> 32, 0))
    found = {r.row: (r.n_best, r.count_sum) for r in alignment.link_support(aligned).collect()}
    assert found == {row: (sum(n for p, n in linked(own).items() if support[p] == most[p >> 32]),
                           sum(n * support[p] for p, n in linked(own).items())) for row, own in groups.items() if own}


def test_an_empty_table(spark):
    docs = alignment.numbered(spark.createDataFrame([], "doc_id long, text string"))
    aligned = alignment.align(docs, alignment.read_tokenizers())
    assert aligned.count() == 0 and alignment.link_support(aligned).count() == 0
