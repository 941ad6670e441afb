from __future__ import annotations

import random
import re
from collections import Counter

from shelfspark.llm.quality_rules import judged
from tests.llm.conftest import sentence


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again),
            len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_counts_equal_a_plain_count(make_documents, odd_rows):
    rng = random.Random(4)
    rows = list(odd_rows)
    for d in range(120):
        words = sentence(rng, rng.choice([0, 1, 2, 3, 4, 49, 50, 51, 400]), rng.choice([1, 3, 12, 5000]))
        rows.append((d, "".join(w + rng.choice([" ", "\n", "\n\n", "\t", "| ", "\r\n"]) for w in words)))
    found = judged(make_documents(rows)).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                "n_repeat_words", "base_failed", "kept").collect()
    assert {r[0]: tuple(r[1:7]) for r in found} == {d: brute_force(t) for d, t in rows}
    assert not any(r.kept and r.base_failed for r in found)


def test_different_runs_with_an_equal_short_hash(make_documents):
    # Made-up words: the upper 49 bits of the hashes of "a b w31275017" and "a b w63699811" are equal.
    one, other = "a b w31275017", "a b w63699811"
    filler = [" ".join(f"{k}{i}" for i in range(3000)) for k in "pqrs"]
    rows = [(1, " ".join([filler[0], one, filler[1], other, filler[2], filler[3]])),
            (2, " ".join([filler[0], one, filler[1], other, filler[2], one, filler[3]]))]
    found = {r[0]: r[1] for r in judged(make_documents(rows)).select("row.doc_id", "n_repeat_words").collect()}
    assert found == {1: 0, 2: 6} == {d: brute_force(t)[4] for d, t in rows}


def test_plain_text_is_kept_and_noise_is_not(make_documents):
    rng = random.Random(9)
    plain = ["the " + " of ".join(sentence(rng, 3)) for _ in range(30)]
    rows = [(1, " ".join(plain)), (2, " ".join(plain).upper()), (3, " ".join(plain).replace(" ", "## ")), (4, "\n".join(plain[:15] * 3))]
    assert {r[0]: r[1] for r in judged(make_documents(rows)).select("row.doc_id", "kept").collect()} == {
        1: True, 2: False, 3: False, 4: False}
    assert [r[0] for r in judged(make_documents(rows)).where("kept").select("row.*").collect()] == [1]
    assert judged(make_documents([])).count() == 0


def test_plain_text_in_other_languages_is_kept(make_documents):
    # Written for this test: a market day, in Polish and in Russian.
    polish = ("W sobotę rano na rynku było już dużo ludzi i trudno było znaleźć wolne miejsce. Stary sprzedawca stał przy wozie "
              "i ważył jabłka, a jego wnuk liczył monety na skrzynce. Kiedy przyszedł deszcz, wszyscy schowali się pod dachem i "
              "czekali, aż niebo znów się rozjaśni. Potem na placu zostały tylko kałuże i kilka liści kapusty, a my poszliśmy do "
              "domu z pełnym koszem i z dobrą nowiną dla babci.")
    russian = ("В субботу утром на рынке было уже много людей, и найти свободное место было трудно. Старый продавец стоял у телеги и "
               "взвешивал яблоки, а его внук считал монеты на ящике. Когда начался дождь, все спрятались под крышей и ждали, пока "
               "небо снова не станет светлым. Потом на площади остались только лужи и листья капусты, а мы пошли домой с полной "
               "корзиной и с хорошей новостью для бабушки.")
    found = judged(make_documents([(1, polish), (2, russian)])).select("row.doc_id", "base_failed", "kept").collect()
    assert sorted(map(tuple, found)) == [(1, False, True), (2, False, True)]
