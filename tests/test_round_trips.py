"""Property tests: every codec pair gives back the exact text, for generated batches of Unicode text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice import functions as sf

# Any Unicode text without lone surrogates (which UTF-8 cannot carry), short and long.
texts = st.lists(
    st.one_of(
        st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40),
        st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=200, max_size=400),
        st.builds(lambda c, n: c * n, st.sampled_from(["a", "é", "𝄞", "\n", "\r\n", '"']), st.integers(250, 70_000)),
    ),
    min_size=1,
    max_size=12,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SETTINGS
@given(values=texts)
def test_codec_pairs_round_trip(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    out = df.select(
        "i", "t",
        sf.decode_body(sf.encode_body("t")).alias("wire"),
        sf.unpack_frame(sf.pack_frame("t")).alias("frame"),
        sf.inflate_text(sf.deflate_text("t")).alias("zlib"),
        sf.utf8_length("t").alias("n"),
        sf.header_bytes(sf.utf8_length("t")).alias("h"),
        sf.pack_frame("t").alias("packed"),
    ).collect()
    for r in out:
        assert r.wire == r.t and r.frame == r.t and r.zlib == r.t
        assert r.n == len(r.t.encode("utf-8"))
        assert len(r.packed) == r.n + r.h
