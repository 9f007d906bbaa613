import re

from llm.llm_rows import as_rows

from quadframe.llm.surrogates import replace_personal_data

# Made-up people, addresses, numbers and tokens.
TEXTS = {
    1: "Write to Anna.Lee@mail.test or call +1 (017) 555-7713 today.",
    2: "anna.lee@mail.test again, phone 017-555-7713; card 4111 1111 1111 1111, bad card 4111111111111112.",
    3: "token = \"24be64439e3e49cf46b2d7c90f3602a3d0b907ff\"### 152.143.123.131###",
    4: "Mrs. Maria Keller met Mr Keller and Herr KELLER; госпожа Анна Иванова came too.",
    5: "Nothing here: version 3.2, page 12 of 2024.",
    6: None,
    7: "",
    8: "152.143.123.131",
    9: "keeps\n\n  its  spaces\t10.0.0.1 ",
}
SECRETS = ["nna.", "555-7713", "4111", "24be64439e3e", "152.143", "Maria", "Keller", "KELLER", "Анна", "Иванова", "10.0.0.1"]


def _replaced(spark, texts, key="k"):
    rows = [(i, t, len(t or ""), 1.5, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, n_chars INT, row DOUBLE, kind STRING").repartition(3)
    out = replace_personal_data(docs, key, "n_chars")
    assert out.columns == docs.columns and out.dtypes == docs.dtypes
    found = {r["doc_id"]: r["text"] for r in out.collect()}
    assert as_rows(out, "n_chars", "doc_id") == sorted(((len(t or ""), i) for i, t in found.items()), key=repr)
    return found


def _luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def test_surrogates_keep_kind_and_identity(spark):
    new = _replaced(spark, TEXTS)
    assert all(s not in (t or "") for t in new.values() for s in SECRETS)
    assert {i: new[i] for i in (5, 6, 7)} == {i: TEXTS[i] for i in (5, 6, 7)}
    assert new[9].startswith("keeps\n\n  its  spaces\t") and new[9].endswith(" ")

    mail = re.findall(r"\S+@\S+\.example", new[1])[0]
    assert mail[0].isupper() and mail.lower() in new[2]
    phone = re.search(r"\+1 \((\d{3})\) (\d{3}-\d{4})", new[1])
    assert f"phone {phone[1]}-{phone[2]};" in new[2]
    cards = re.findall(r"card ([\d ]+\d)", new[2])
    assert [_luhn(c) for c in cards] == [True, False] and re.fullmatch(r"(\d{4} ){3}\d{4}", cards[0])
    assert re.fullmatch(r'token = "[0-9a-f]{40}"### ' + re.escape(new[8]) + "###", new[3])

    woman, family, man, loud, russian = re.fullmatch(
        r"Mrs\. (\w+) (\w+) met Mr (\w+) and Herr (\w+); госпожа (\w+ \w+) came too\.", new[4]).groups()
    assert family == man and loud == family.upper() and woman.endswith("lina")
    assert re.fullmatch(r"[А-Я][а-я]+лина [А-Я][а-я]+", russian)
    assert _replaced(spark, TEXTS) == new
    assert _replaced(spark, TEXTS, "other")[1] != new[1]


def test_values_that_would_meet_are_drawn_apart(spark):
    # A hundred two-letter hosts and users leave few surrogates to choose from.
    texts = {i: f"{a}{b}@q.test" for i, (a, b) in enumerate((a, b) for a in "abcdefghijklmnop" for b in "abcdefghijklmnop")}
    new = _replaced(spark, texts)
    assert len(set(new.values())) == len(texts) and not set(new.values()) & set(texts.values())


def test_secrets_of_letters_alone(spark):
    # Made-up tokens in texts without any digit.
    secrets = ["AKIA" + "QWERTYUIOPASDFGH", "ghp_" + "aBcDeF" * 6, "sk-" + "abcdefghij" * 2, "xoxb-" + "abcde-fghij",
               "eyJ" + "hbGciOiJ.eyJzdWIi.clnbmFz", "abcdef" * 6, "ABCDEF" * 6]
    new = _replaced(spark, {i: f"The key is {s} today" for i, s in enumerate(secrets)})
    assert all(s not in new[i] and new[i].startswith("The key is ") for i, s in enumerate(secrets))


def test_names_are_replaced_wherever_they_stand(spark):
    # Made-up people.
    new = _replaced(spark, {
        1: "Keller wrote. Dr Anna Keller came; Keller said so, ANNA too. KELLER's kellers and Kellerman stay.",
        2: "Keller and Anna are in no title here.",
        3: "Frau Dr. Braun-Lee's car: Braun-Lee drove. Mr Braun watched Braun.",
    })
    first, given, again, loud, shout = re.fullmatch(
        r"(\w+) wrote\. Dr (\w+ \w+) came; (\w+) said so, (\w+) too\. (\w+)'s kellers and Kellerman stay\.", new[1]).groups()
    assert given == f"{loud.capitalize()} {first}" and first == again == shout.capitalize() and shout.isupper()
    assert "Keller" not in (first, loud) and new[2] == "Keller and Anna are in no title here."
    one, two, man, same = re.fullmatch(r"Frau Dr\. (\w+)'s car: (\w+) drove\. Mr (\w+) watched (\w+)\.", new[3]).groups()
    assert one == two and man == same and one != man and "Braun" not in new[3]


def test_numbers_in_pairs_and_long_addresses(spark):
    # Made-up numbers and addresses.
    phones = ["01 23 45 67 89", "+33 1 23 45 67 89", "01.23.45.67.89", "+33 (0)1 23 45 67 89", "612 34 56 78",
              "+34 612 34 56 78", "91 123 45 67", "044 668 18 00"]
    addresses = ["2001:db8:85a3::8a2e:370:7334", "fe80::1", "2001:0DB8:85a3:0000:0000:8a2e:0370:7334", "dead:beef::cafe"]
    stay = "std::add, Face::add, a[1::2], 12:30:45, 08-12-24 10:30, 06.12.2024"
    new = _replaced(spark, dict(enumerate([f"<{x}>" for x in phones + addresses] + [stay])))
    plain = [re.sub(r"\D", "", new[i])[-9:] for i in range(len(phones))]
    assert all(re.sub(r"\d", "0", new[i]) == re.sub(r"\d", "0", f"<{x}>") for i, x in enumerate(phones))
    assert all(n != re.sub(r"\D", "", x)[-9:] for n, x in zip(plain, phones))
    assert len(set(plain[:4])) == 1 and plain[4] == plain[5] and len(set(plain)) == 4
    assert all(re.fullmatch("<2001:db8(:[0-9a-f]{4}){6}>", new[len(phones) + i]) for i in range(len(addresses)))
    assert new[len(phones) + len(addresses)] == stay


def test_tokens_and_keys_of_any_length(spark):
    # Made-up tokens and a made-up key.
    long = "aB3_" * 1500
    secrets = [f"eyJ{long}.{long}.{long}", "0f" * 400, "sk-" + "Zz9" * 200, "github_pat_" + "A1b2" * 10, "github_pat_" + "abcd" * 10]
    key = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4\n\nMIIabc+/def\nghi=\n-----END RSA PRIVATE KEY-----"
    new = _replaced(spark, {**{i: f"<{s}> stays" for i, s in enumerate(secrets)}, 9: f"a {key} b", 10: key.replace("MII", "xyz")})
    for i, secret in enumerate(secrets):
        assert re.fullmatch(r"<[\w.-]+> stays", new[i]) and len(new[i]) == len(secret) + 8
        assert not any(secret[at:at + 12] in new[i] for at in range(0, len(secret) - 12, 12))
    assert re.fullmatch(r"a -----BEGIN RSA PRIVATE KEY-----\n[^-]+-[^-]+\n-----END RSA PRIVATE KEY----- b", new[9])
    assert "abc+" not in new[9] and new[9][2:-2] != new[10]


def test_one_phone_number_in_all_its_formats(spark):
    # Made-up numbers.
    formats = ["+33123456789", "+33 1 23 45 67 89", "0123456789", "01 23 45 67 89", "+33 (0)1 23 45 67 89"]
    new = _replaced(spark, dict(enumerate([*formats, "612345678", "+34 612 34 56 78", "order 123456789, 2024"])))
    ends = [re.sub(r"\D", "", new[i])[-9:] for i in range(7)]
    assert len(set(ends[:5])) == 1 and ends[5] == ends[6] and ends[0] not in ("123456789", ends[5]) and ends[5] != "612345678"
    assert new[7] == "order 123456789, 2024"


def test_names_people_give_themselves(spark):
    # Made-up people.
    new = _replaced(spark, {1: "My name is Anna Keller. Keller it is, Anna.", 2: "Ich heiße Jonas.", 3: "My name is long.",
                            4: "Mr May came in May. On 3 May and May 4, May spoke; since May all is well, said Mr May."})
    given, family, again, first = re.fullmatch(r"My name is (\w+) (\w+)\. (\w+) it is, (\w+)\.", new[1]).groups()
    assert family == again != "Keller" and given == first != "Anna"
    assert re.fullmatch(r"Ich heiße \w+\.", new[2]) and "Jonas" not in new[2] and new[3] == "My name is long."
    who = re.fullmatch(r"Mr (\w+) came in May\. On 3 May and May 4, (\w+) spoke; since May all is well, said Mr (\w+)\.", new[4])
    assert len(set(who.groups())) == 1 and who[1] != "May"


def test_very_long_rows_of_titles(spark):
    titles = "Dr" + " Dr" * 20_000
    found = _replaced(spark, {1: titles, 2: "Dr Prof. Anna Keller said"})  # a made-up name
    assert found[1] == titles
    assert found[2].startswith("Dr Prof. ") and found[2].endswith(" said") and "Keller" not in found[2]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id LONG, text STRING, n_chars LONG")
    assert replace_personal_data(docs, "k").count() == 0
