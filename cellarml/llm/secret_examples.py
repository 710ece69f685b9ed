"""Invented findings with known labels, from which a secret model learns what a corpus may not show.

Most corpora hold few kinds of secrets, and few of the harmless things that look
like them: digests, identifiers, names of files, web addresses, and the plain
words that follow "password:" in a manual. None of the values here is a real credential.
"""

from __future__ import annotations

import random
import string

#: Frequent English words of manuals and addresses, for texts whose own words are not English.
PLAIN_WORDS = (
    "about above account address after annual answer article available before below between building change chapter choose city "
    "company contact content country current default description document draft during email empty enter example field final first "
    "following general group guide history house image important information invalid item last later letter list local manual member "
    "message missing month must name national never new news none number online only optional order other page part people person "
    "picture place please product project public question report required research result review same season second section see "
    "service several short simple small state story street string student summary support system table team their this time today "
    "travel true unique until update user value version water week when which window without word work world write year your"
).split()

HEX, BASE62 = "0123456789abcdef", string.ascii_letters + string.digits
KEY_STARTS = ["sk_live_", "ghp_", "glpat-", "xoxb-", "AKIA", "npm_", "hf_"]
NAMED = ['api_key = "', "token: ", "SECRET_KEY=", "'auth_token': '", 'private_key="', "credentials = ", "access key: ", '"secret": "', "signing-key: '"]
PASSWORDS = ['password = "', "password: ", "DB_PASSWORD=", "pwd: '", 'passwd="', "passphrase: "]
SPOKEN = ["then use ", "my key is ", "try it with ", "you can log in with "]


def _secret(r: random.Random) -> tuple[str, str]:
    """(value, text before)"""
    take = lambda letters, low, high: "".join(r.choices(letters, k=r.randint(low, high)))
    kind = r.randrange(7)
    if kind == 0:
        return take(HEX, 24, 64), r.choice(NAMED)
    if kind == 1:
        return take(BASE62, 18, 48), r.choice(NAMED + SPOKEN)
    if kind == 2:
        return take(BASE62 + "+/", 24, 64), r.choice([*NAMED, "-----BEGIN PRIVATE KEY-----\n"])
    if kind == 3:
        return r.choice(KEY_STARTS) + take(BASE62, 16, 36), r.choice(NAMED + SPOKEN + [" ", "("])
    if kind == 4:
        return take(BASE62 + "!$%&*+#", 8, 16), r.choice(PASSWORDS)
    if kind == 5:
        return take(string.ascii_lowercase, 18, 40), r.choice(NAMED)
    return take(BASE62 + "._-", 20, 60), r.choice(["Authorization: Bearer ", "bearer "])


def _harmless(r: random.Random, words: list[str]) -> tuple[str, str]:
    take = lambda letters, low, high: "".join(r.choices(letters, k=r.randint(low, high)))
    some = lambda low, high: r.choices(words, k=r.randint(low, high))
    kind = r.randrange(9)
    if kind < 2:
        return take(HEX, *r.choice([(32, 32), (40, 40), (64, 64)])), r.choice(["commit ", "fixed in ", "sha256:", "checksum ", "revision ", "digest: ", "md5 = ", "see ", "tree/"])
    if kind == 2:
        return "-".join(take(HEX, n, n) for n in (8, 4, 4, 4, 12)), r.choice(["id ", "request_id=", 'uuid: "', "session ", "see "])
    if kind == 3:
        parts = [*some(2, 6), str(r.randint(1, 2030)), *some(0, 3)]
        return r.choice("_-").join(parts), r.choice(["see ", "open ", "file: ", 'name="', "in ", "("])
    if kind == 4:
        path = "/".join([r.choice(["com", "org", "net", "de"]), *some(0, 2), str(r.randint(1, 2030)), "-".join([*some(2, 7), str(r.randrange(9999))])])
        return path, f"https://www.{r.choice(words)}."
    if kind == 5:
        return take("0123456789", 16, 22), r.choice(["order ", "card ", "account ", "number: "])
    if kind == 6:
        return "".join(w.capitalize() for w in some(2, 5)) + str(r.randrange(99)), r.choice(["call ", "class ", "the type ", "name = "])
    if kind == 7:
        return r.choice(words), r.choice(PASSWORDS[1:2] + NAMED[1:2] + ["secret: ", "access key: ", "Password: ", "API key: ", "passphrase: "])
    return " ".join(some(1, 4)), r.choice(['"password": "', 'token = "', 'secret: "'])


def invented_findings(known: frozenset[str], n: int, seed: int = 0) -> list[tuple[str, str, str, str, float]]:
    """``n`` findings (value, text before, text after, path, label), half of them secrets, with words of the dictionary ``known``."""
    r = random.Random(seed)
    words = PLAIN_WORDS * 4 + r.choices(sorted(known), k=len(PLAIN_WORDS) * 4 if known else 0)
    found = []
    for k in range(n):
        value, before = _secret(r) if k % 2 else _harmless(r, words)
        before = " ".join(r.choices(words, k=r.randint(0, 6))) + r.choice(["\n", " "]) + before
        quote = before[-1] if before[-1] in "\"'" else ""
        found.append((value, before[-60:], f"{quote}{r.choice(['', ',', '.'])} {' '.join(r.choices(words, k=4))}", "", float(k % 2)))
    return found
