"""Tests for the rating, star and topic models. All review texts are synthetic."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest

from reelgauge.models import stars, topics
from reelgauge.models.factors import solve_least_squares
from reelgauge.models.predictor import RatingPredictor
from reelgauge.quality.expected_sql import CLEAN_BLOCK_RATINGS, CLEAN_REVIEWS
from tests.support import assert_same_rows

RATING_SCHEMA = "movie_id bigint, user_id bigint, rating int, rated_on date"
TEXT_SCHEMA = "rating int, review_headline string, review_body string"
REVIEW_SCHEMA = f"product_title string, product_category string, {TEXT_SCHEMA}"


def rmse(errors):
    return np.sqrt(np.mean(np.square(list(errors))))


def test_cold_start_prediction_falls_back_to_global_mean(frame):
    day = date(2020, 1, 1)
    model = RatingPredictor.fit(
        frame(RATING_SCHEMA, [(2**40, -1, 5, day), (2, 2**62, 2, day)])
    )
    scored_df = model.score(frame("movie_id bigint, user_id bigint", [(7, 7)]))
    assert_same_rows(scored_df, [(7, 7, False, 3.5)])


def assert_valid_recommendations(recommendations, history):
    movie_ids = {movie_id for movie_id, *_ in history}
    rated_by_user = defaultdict(set)
    recs_by_user = defaultdict(list)
    for movie_id, user_id, *_ in history:
        rated_by_user[user_id].add(movie_id)
    for row in sorted(recommendations):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() == {
        user_id
        for user_id, rated in rated_by_user.items()
        if 5 <= len(rated) < len(movie_ids)
    }
    for user_id, rows in recs_by_user.items():
        unrated = movie_ids - rated_by_user[user_id]
        assert [row.place - 1 for row in rows] == list(range(min(10, len(unrated))))
        assert len(unrated & {row.movie_id for row in rows}) == len(rows)
        scores = [row.score for row in rows]
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    return {user_id: rated_by_user[user_id] for user_id in recs_by_user}


def test_least_squares_uses_partial_aggregation_for_popular_movie(frame):
    rng = np.random.default_rng(0)
    user_factors = rng.normal(size=(300, 4))
    ratings = rng.normal(size=300)
    rows = [
        (1, factors, rating)
        for factors, rating in zip(user_factors.tolist(), ratings.tolist())
    ]
    ratings_df = frame(
        "movie_id bigint, taste array<double>, rating double", rows
    ).repartition(5)
    movie_factors_df = solve_least_squares(
        ratings_df, "movie_id", rank=4, regularisation=0.1
    )
    expected = np.linalg.solve(
        user_factors.T @ user_factors + 30 * np.eye(4), user_factors.T @ ratings
    )
    assert movie_factors_df.first().taste == pytest.approx(expected)
    assert (
        "partial_sum"
        in movie_factors_df._jdf.queryExecution().executedPlan().toString()
    )


def test_star_prediction_uses_full_text_and_ignores_case_and_nulls(frame):
    model = stars.fit_star_model(
        frame(TEXT_SCHEMA, [(5, "", "so superb"), (1, "", "so dull")] * 5)
    )
    padding = "so " * 20_000
    texts = [(None, None), ("", ""), ("", "SUPERB"), (None, "superb")]
    texts += [("", f"{padding}superb"), ("", f"{padding}dull")]
    scored_df = stars.predict_stars(
        model, frame(TEXT_SCHEMA, [(n, *t) for n, t in enumerate(texts)])
    )
    null, empty, upper, lower, positive, negative = (
        row.predicted for row in sorted(scored_df.collect())
    )
    assert null == empty and upper == lower and positive > negative + 1


def get_word_groups(topics_df):
    words_by_topic = defaultdict(list)
    for row in topics_df.collect():
        words_by_topic[row.topic].append(row.word)
    return sorted(map(sorted, words_by_topic.values()))


def test_recovers_synthetic_topics_and_attributes_low_ratings_to_correct_title(frame):
    rng, reviews = Random(0), []
    true_topics = [
        [f"{topic}{n}" for n in range(12)] for topic in ("box", "plot", "sound", "cast")
    ]
    for _ in range(4000):
        title, topic = f"Film {rng.randrange(12)}", rng.choice(true_topics)
        rating = (
            1 if (title, topic) == ("Film 7", true_topics[2]) else rng.choice([4, 5])
        )
        body = " ".join(
            ["the film", *rng.sample(topic, 3), f"aside{rng.randrange(15)}"]
        )
        reviews.append((title, "disc", rating, "superb" if rating > 4 else None, body))
    texts_df, topics_df = topics.learn_topics(frame(REVIEW_SCHEMA, reviews))
    assert get_word_groups(topics_df) == sorted(map(sorted, true_topics))
    worst = topics.compute_topic_ratings(texts_df, topics_df).sort("rating_gap").first()
    assert (worst.title_key, worst.topic_words[:5], worst.poor_share) == (
        "film 7",
        "sound",
        1.0,
    )


def test_distinguishes_complaint_and_rare_topics_from_sentiment_topics(frame):
    rng, reviews = Random(1), []
    topic_names = "box", "plot", "glitch", "rare"
    subject_words = {topic: [f"{topic}{n}" for n in range(6)] for topic in topic_names}
    sentiment_words = {
        True: [f"good{n}" for n in range(6)],
        False: [f"bad{n}" for n in range(6)],
    }
    for n in range(12_000):
        topic = "rare" if n < 90 else rng.choice(["box", "plot", "glitch"])
        rating = rng.randint(1, 3 if topic == "glitch" else 5)
        words = rng.sample(subject_words[topic], 3) + rng.sample(
            sentiment_words[rating > 2], 3
        )
        words += [f"aside{rng.randrange(2100)}" for _ in range(16)]
        reviews.append((f"Film {n % 12}", "disc", rating, None, " ".join(words)))
    word_counts = Counter(word for *_, body in reviews for word in body.split())
    assert not any(word.startswith("rare") for word, _ in word_counts.most_common(2000))

    texts_df, topics_df = topics.learn_topics(frame(REVIEW_SCHEMA, reviews))
    assert get_word_groups(topics_df) == sorted(
        [*subject_words.values(), *sentiment_words.values()]
    )
    topic_kinds = (
        topics.compute_topic_ratings(texts_df, topics_df)
        .select("topic_words", "kind")
        .distinct()
        .collect()
    )
    assert {words.split(",")[0][:-1]: kind for words, kind in topic_kinds} == (
        dict.fromkeys(subject_words, "subject") | {"good": "verdict", "bad": "verdict"}
    )
