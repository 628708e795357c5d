"""Labelled findings to train the secret scan's filter: made-up contexts around random strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Path of the file, what stands before and behind the string, its form, and whether it is a secret.
CONTEXTS = (
    ("src/config.py", 'token = "', '"', "hex40", 1),
    ("notes.txt", 'and then the token = "', '" was used', "hex40", 1),
    ("deploy/settings.yml", "api_key: ", "", "hex32", 1),
    ("web/1", 'secret = "', '" text goes on', "mixed40", 1),
    ("app/env", "AWS_SECRET_ACCESS_KEY=", "", "mixed40", 1),
    ("app/env", "password: ", "", "mixed20", 1),
    ("mail/7", "my auth token is ", " please keep it", "mixed32", 1),
    ("src/client.js", "Authorization: Bearer ", "'", "mixed40", 1),
    ("page", 'credential="', '";', "hex64", 1),
    ("scripts/run.sh", "export ACCESS_KEY='", "'", "upper20", 1),
    ("git.log", "commit ", " merged", "hex40", 0),
    ("package-lock.json", 'integrity: "sha512-', '"', "mixed64", 0),
    ("release/SHA256SUMS", "checksum ", "  archive.tar", "hex64", 0),
    ("docs/about.html", "md5 digest ", " of the file", "hex32", 0),
    ("web/2", "see http://site.example/", " for more", "words", 0),
    ("notes.txt", "order number ", " was shipped", "digits", 0),
    ("web/3", "the file ", " is attached", "words", 0),
    ("tests/test_login.py", 'token = "', '"', "sample", 0),
    ("docs/readme", "api_key = ", " (replace it)", "sample", 0),
    ("db/rows.csv", "uuid ", " , next", "uuid", 0),
    ("web/4", "the sum of it ", " and so on", "repeated", 0),
    ("assets/img", "data:image/png;base64,", ")", "mixed64", 0),
    ("app/env", "password: ", "", "mixed10", 1),
    ("src/config.py", 'password = "', '"', "marked", 1),
    ("web/12", 'password = "', '"', "mixed8", 1),
    ("src/config.py", '"api_key": "', '", ', "mixed8", 1),
    ("notes.txt", "pwd: ", " and", "mixed8", 1),
    ("app/env", "password=", "", "lower12", 1),
    ("web/11", "password: ", " and", "lower12", 1),
    ("web/5", "db_pwd=", " and so on", "marked", 1),
    ("deploy/settings.yml", "passwd: ", "", "chosen", 1),
    ("web/6", 'the password = "', '" was used', "chosen", 1),
    ("src/client.js", 'secret = "', '"', "letters40", 1),
    ("app/env", "AWS_ACCESS_KEY_ID=", "", "letters20", 1),
    ("web/7", "you can use ", " for it", "letters20", 1),
    ("web/8", "and the ", " is old", "names", 0),
    ("web/9", "", "", "names", 0),
    ("src/api.py", "auth = ", "", "names", 0),
    ("src/api.py", "password: ", " and", "plain", 0),
    ("src/api.py", "token = ", "", "plain", 0),
    ("web/10", 'secret: "', '"', "plain", 0),
    ("deploy/key.pem", "", "", "block", 1),
    ("web/13", "and then ", " was sent", "block", 1),
    ("docs/readme", "a key begins with ", "", "no key", 0),
)


def labelled_findings(spark: SparkSession, each: int = 25) -> DataFrame:
    """`path, before, value, after, label`: every context around `each` different strings."""
    hexes = F.sha2(F.concat("id", F.lit("/"), "form"), 256)
    mixed = F.regexp_replace(F.base64(F.encode(hexes, "utf-8")), "=", "")
    mixed = F.concat(F.translate(F.substring(F.base64(F.unhex(hexes)), 1, 43), "+/=", "x7Q"), F.substring(mixed, 20, 21))
    words = F.element_at(F.array(*map(F.lit, ("annual-report-of-the-year-", "index/main/chapter/part", "holiday_photo_with_family_", "the-best-way-to-cook-rice-"))), (F.col("id") % 4 + 1).cast("int"))
    one_of = lambda *texts: F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % len(texts) + 1).cast("int"))
    letters = F.translate(mixed, "0123456789", "qWzKxJvPbG")
    values = {
        "mixed8": F.substring(mixed, 3, 8), "mixed10": F.substring(mixed, 1, 10), "letters40": F.substring(letters, 1, 40),
        "lower12": F.lower(F.substring(letters, 1, 12)),
        "letters20": F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16))),
        "marked": F.concat(F.substring(mixed, 1, 4), one_of("!", "@", "%", "."), F.substring(mixed, 5, 5), one_of("#", "$", "&"), F.substring(mixed, 10, 2)),
        "chosen": F.concat(one_of("Summer", "dragon", "Monkey", "hunter", "Berlin"), F.substring(F.conv(F.substring(hexes, 1, 8), 16, 10), 1, 3), one_of("!", "", "?")),
        "names": one_of("internationalization", "getElementsByClassName", "the-history-of-the-old-town", "CONFIGURATION_OPTIONS_TABLE", "content/themes/pictures/summer",
                        "Rechtsschutzversicherung", "electroencephalographically", "thehathandionthereofinges", "TERMS_AND_CONDITIONS_OF_SALE", "----------------------Notes"),
        "plain": one_of("None", "string", "required", "process.env.PASSWORD", "getPassword()", "${DB_PASSWORD}", "optional", "forgotten", "incorrect", "self.token", "there are many ways"),
        "hex32": F.substring(hexes, 1, 32), "hex40": F.substring(hexes, 1, 40), "hex64": hexes,
        "mixed20": F.substring(mixed, 1, 20), "mixed32": F.substring(mixed, 1, 32), "mixed40": F.substring(mixed, 1, 40),
        "mixed64": mixed, "upper20": F.concat(F.lit("AK"), F.upper(F.substring(mixed, 1, 18))),
        "digits": F.concat(F.lit("N"), F.lpad(F.conv(F.substring(hexes, 1, 12), 16, 10), 20, "0")),
        "words": F.concat(words, (F.col("id") + 1990).cast("string")),
        "sample": F.concat(F.element_at(F.array(*map(F.lit, ("your-token-here-", "example_key_for_test_", "xxxxxxxxxxxxxxxxxxxx", "dummy-password-value-"))), (F.col("id") % 4 + 1).cast("int")), (F.col("id") % 1000).cast("string")),
        "uuid": F.regexp_replace(F.substring(hexes, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        "block": F.concat(F.lit("-----BEGIN RSA PRIVATE KEY-----\n"), F.repeat(F.concat(mixed, F.lit("\n")), 6), F.lit("-----END RSA PRIVATE KEY-----")),
        "no key": one_of("-----BEGIN PRIVATE KEY-----", "-----BEGIN RSA PRIVATE KEY-----\n...\n-----END RSA PRIVATE KEY-----"),
        "repeated": F.repeat(F.substring(hexes, 1, 3), 10),
    }
    contexts = spark.createDataFrame(list(CONTEXTS), "path string, before string, after string, form string, label int").coalesce(1)
    rows = contexts.withColumn("id", F.explode(F.sequence(F.lit(1), F.lit(each))))
    value = F.coalesce(*[F.when(F.col("form") == name, made) for name, made in values.items()])
    return rows.select("path", "before", value.alias("value"), "after", F.col("label").cast("double"))
