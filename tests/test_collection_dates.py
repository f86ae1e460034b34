from rinkcast.plans.collect import collect_season, season_pages


def test_collection_covers_only_the_chosen_dates(spark, sf001):
    days = sorted(r[0] for r in season_pages(spark, sf001).select("request_key").distinct().collect())
    middle = days[len(days) // 2]
    games = lambda **dates: {r[0] for r in collect_season(spark, sf001, strict=False, **dates).select("game_id").collect()}
    whole, early, late = games(), games(end=days[len(days) // 2 - 1]), games(start=middle)
    assert early and early < whole
    assert early | late == whole
    assert games(start="1999-01-01", end="1999-12-31") == set()
