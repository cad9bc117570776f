"""Secrets against plain patterns and plain counts. All texts, names and keys are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from contrail.llm.secrets import find_secrets, redact_secrets

SCHEMA = "doc_id long, text string, kind string, value string, n_chars int"
NAMES = """
getElementsByTagNameFromDocument convertToJsonOrXmlByType org/apache/Spark/sql2/functions com/blog/2024/how-to-write-a-good-test
AbstractSingletonProxyFactoryBean numberOfRetriesBeforeTimeout isUserAllowedToReadAndWrite src/main/java/com/acme/App2Controller
createOrReplaceTempView2 XMLHttpRequestEventTarget onSharedPreferenceChanged /usr/local/lib/python3/site-packages
2024-01-31-release-notes-for-version-3 how-to-train-your-own-model-in-10-steps ThreadPoolExecutorServiceImpl
DocumentBuilderFactoryImplV2 images/products/2023/summer-dress-blue-38 static/js/main-bundle-2-legacy
user_profile_image_url_https_2x setContentViewFromLayoutXml findAllByLastNameAndFirstNameOrderByAge
HKEY_LOCAL_MACHINE/Software/Classes convertMillisToDaysAndHours isA_OrB_AndNotC_ByDefault
wp-content/uploads/2019/06/header-image-1 MAX_NUMBER_OF_CONNECTIONS_PER_HOST_2 test_near_words_equal_all_pairs_v2
InternetExplorer11CompatibilityMode chapter-12-the-return-of-the-king-part-2 NSMutableAttributedStringBuilder
onTouchEventListenerForView3D iPhone14ProMaxWithAppleCare Donaudampfschifffahrtsgesellschaft-2
articles/les-meilleures-recettes-de-2021 noticias/2022/el-precio-de-la-gasolina computeMeanAndStdOfAllColumns
setOnItemSelectedListenerForSpinner1 GetWindowThreadProcessIdByName en/docs/v2/guides/getting-started
app/src/test/resources/data-01/input UTF8StringToLatin1Converter readFromS3AndWriteToHdfs toISOStringWithoutMillis
mapPartitionsWithIndexInternal Boeing747-and-AirbusA380-compared my-very-long-branch-name-for-issue-1234
SELECT_ALL_FROM_TABLE_WHERE_ID_IS_1 parseIntOrDefaultToZeroIfNaN kubernetes-pod-autoscaler-config-v1beta2
calculateTotalPriceInclVATAndShipping
""".split()


def table(spark, texts):
    """Texts as documents, with columns whose names the operator uses for itself."""
    return spark.createDataFrame([(i, t, "clash", "clash", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_names_paths_and_titles_are_no_secrets(spark):
    assert len(NAMES) == 50
    assert [r.value for r in find_secrets(table(spark, NAMES)).collect()] == []


def base_spans(text: str) -> list[tuple]:
    """The fixed rules, matched from left to right without overlap."""
    name = r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    rules = {"assign": name + r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    return [(kind, m.start(), m.end()) for kind, rule in rules.items() for m in re.finditer(rule, text) if len(m[1]) >= least[kind]]


def test_base_spans_equal_plain_patterns(spark):
    dice = random.Random(9)
    parts = ["password", "PassWd", "api_key", "ApiKey", "token", '"', "'", " ", "  ", ":", "=", "é", "𝒳", "\n", "AKIA", "ABCDEFGHIJ123456", "0123456789abcdef", "ab12", "secret", "x/y.z", "-_", "12345"]
    texts = [None, "", *("".join(dice.choices(parts, k=dice.randrange(1, 40))) for _ in range(1500))]
    got = {(r.doc_id, r.kind, r.start, r.end) for r in find_secrets(table(spark, texts)).filter("base").collect()}
    assert got == {(i, *span) for i, t in enumerate(texts) for span in base_spans(t or "")}


@pytest.mark.parametrize(("text", "found"), [("a1" * 2_500_000, 0), ("".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=5_000_000)), 1)])
def test_string_of_five_megabytes_takes_seconds(spark, text, found):
    began = time.monotonic()
    assert find_secrets(table(spark, [text])).filter("not base").count() == found
    assert time.monotonic() - began < 120


def test_key_at_the_end_of_a_long_string_is_found(spark):
    text = "ab/1" * 9_000 + "k7Qz9XwR2mVb8TnLp4Js"
    assert [r.value for r in find_secrets(table(spark, [text])).collect()] == [text]
    assert redact_secrets(table(spark, [f"see {text} here", None])).select("text", "n_chars").collect() == [("see [SECRET] here", 17), (None, 0)]
