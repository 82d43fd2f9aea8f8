"""Check each query against its reference SQL on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tallyworks.enrolment import queries as enrolment
from tallyworks.enrolment import sql as enrolment_sql
from tallyworks.football import queries as football
from tallyworks.football import sql as football_sql
from tallyworks.retail import queries as retail
from tallyworks.retail import sql as retail_sql
from tallyworks.staff import queries as staff
from tallyworks.staff import sql as staff_sql
from tallyworks.streaming import queries as streaming
from tallyworks.streaming import sql as streaming_sql
from tallyworks.text import queries as text
from tallyworks.text import sql as text_sql
from tallyworks.vehicles import queries as vehicles
from tallyworks.vehicles import sql as vehicles_sql
from tests.support import assert_matches_sql, shrunken_limits

SQL_BY_QUERY = {
    football.results_with_dates: football_sql.RESULTS_WITH_DATES,
    football.recent_results: football_sql.RECENT_RESULTS,
    football.completed_results: football_sql.COMPLETED_RESULTS,
    football.continental_finals_results: football_sql.EURO_FINALS_RESULTS,
    football.team_results: football_sql.TEAM_RESULTS,
    football.teams: football_sql.TEAMS,
    football.team_appearances: football_sql.TEAM_APPEARANCES,
    football.goal_difference_by_opponent: football_sql.GOAL_DIFFERENCE_BY_OPPONENT,
    football.best_and_worst_opponents: football_sql.BEST_AND_WORST_OPPONENTS,
    football.pairing_totals: football_sql.PAIRING_TOTALS,
    football.head_to_head_records: football_sql.HEAD_TO_HEAD_RECORDS,
    football.tournament_standings: football_sql.TOURNAMENT_STANDINGS,
    football.home_advantage: football_sql.HOME_ADVANTAGE,
    football.team_recent_form: football_sql.TEAM_RECENT_FORM,
    football.match_settings: football_sql.MATCH_METADATA,
    football.credited_goals: football_sql.CREDITED_GOALS,
    football.performances: football_sql.GOALS_BY_SCORER_AND_MATCH,
    football.scorer_totals: football_sql.SCORER_TOTALS,
    football.scorer_goals_per_match: football_sql.SCORER_GOALS_PER_MATCH,
    football.hat_tricks: football_sql.HAT_TRICKS,
    football.top_scorers: football_sql.TOP_SCORERS,
    football.top_scorers_with_ties: football_sql.TOP_SCORERS_WITH_TIES,
    football.top_scorers_across_hosts: football_sql.TOP_SCORERS_ACROSS_HOSTS,
    football.scorer_careers: football_sql.SCORER_CAREERS,
    football.goal_result_reconciliation: football_sql.GOAL_RESULT_RECONCILIATION,
    football.conflicting_results: football_sql.CONFLICTING_RESULTS,
    football.team_name_variants: football_sql.TEAM_NAME_VARIANTS,
    football.defeats: football_sql.DEFEATS,
    football.world_finalists: football_sql.WORLD_CUP_PARTICIPANTS,
    football.finalist_defeats: football_sql.PARTICIPANT_DEFEATS,
    football.defeat_gaps: football_sql.DEFEAT_GAPS,
    football.longest_unbeaten_periods: football_sql.LONGEST_UNBEATEN_PERIODS,
    football.unbeaten_match_runs: football_sql.UNBEATEN_MATCH_RUNS,
    football.opponent_adjusted_goal_difference: football_sql.OPPONENT_ADJUSTED_GOAL_DIFFERENCE,
    football.team_pagerank: football_sql.TEAM_PAGERANK,
    football.scorer_totals_backfill: football_sql.SCORER_TOTALS,
    football.match_results_load: football_sql.MATCH_RESULTS_LOAD,
    football.match_results_upsert: football_sql.MATCH_RESULTS_UPSERT,
    vehicles.typed_registrations: vehicles_sql.TYPED_REGISTRATIONS,
    vehicles.raw_line_cities: vehicles_sql.RAW_LINE_CITIES,
    vehicles.registrations_of_make: vehicles_sql.REGISTRATIONS_OF_MAKE,
    vehicles.county_model_years: vehicles_sql.COUNTY_MODEL_YEARS,
    vehicles.vehicle_ages: vehicles_sql.VEHICLE_AGES,
    vehicles.top_cities_from_raw_lines: vehicles_sql.TOP_CITIES_FROM_RAW_LINES,
    vehicles.cities_by_make: vehicles_sql.CITIES_BY_MAKE,
    vehicles.newest_and_oldest_county: vehicles_sql.NEWEST_AND_OLDEST_COUNTY,
    vehicles.model_share_by_county: vehicles_sql.MODEL_SHARE_BY_COUNTY,
    vehicles.top_county_by_model_share: vehicles_sql.TOP_COUNTY_BY_MODEL_SHARE,
    vehicles.model_average_age: vehicles_sql.MODEL_AVERAGE_AGE,
    vehicles.leading_models_by_county: vehicles_sql.LEADING_MODELS_BY_COUNTY,
    vehicles.make_growth_by_model_year: vehicles_sql.MAKE_GROWTH_BY_MODEL_YEAR,
    vehicles.vehicle_column_profile: vehicles_sql.VEHICLE_COLUMN_PROFILE,
    vehicles.vehicles_csv_export: vehicles_sql.VEHICLES_CSV_EXPORT,
    vehicles.vehicle_export_load: vehicles_sql.VEHICLE_EXPORT_LOAD,
    vehicles.vehicle_county_moves: vehicles_sql.VEHICLE_COUNTY_MOVES,
    vehicles.vehicle_registry_history: vehicles_sql.VEHICLE_REGISTRY_HISTORY,
    vehicles.vehicle_catchments: vehicles_sql.VEHICLE_CATCHMENTS,
    vehicles.vehicle_registry_upsert: vehicles_sql.VEHICLE_REGISTRY_UPSERT,
    retail.purchases_with_headings: retail_sql.PURCHASES_WITH_HEADINGS,
    retail.customer_average_spend: retail_sql.CUSTOMER_AVERAGE_SPEND,
    retail.top_spending_occupations: retail_sql.TOP_SPENDING_OCCUPATIONS,
    retail.gender_spend_gap: retail_sql.GENDER_SPEND_GAP,
    retail.gender_spend_gap_matched: retail_sql.GENDER_SPEND_GAP_MATCHED,
    retail.segments_where_men_spend_more: retail_sql.SEGMENTS_WHERE_MEN_SPEND_MORE,
    retail.demographic_spend_subtotals: retail_sql.DEMOGRAPHIC_SPEND_SUBTOTALS,
    retail.customer_profiles: retail_sql.CUSTOMER_PROFILES,
    retail.top_segments_per_product: retail_sql.TOP_SEGMENTS_PER_PRODUCT,
    retail.top_segments_per_known_product: retail_sql.TOP_SEGMENTS_PER_KNOWN_PRODUCT,
    retail.product_counts_by_demographic: retail_sql.PRODUCT_COUNTS_BY_DEMOGRAPHIC,
    retail.top_products_by_demographic: retail_sql.TOP_PRODUCTS_BY_DEMOGRAPHIC,
    retail.top_products_labelled: retail_sql.TOP_PRODUCTS_LABELLED,
    retail.top_product_single_winner: retail_sql.TOP_PRODUCT_SINGLE_WINNER,
    retail.top_categories_by_demographic: retail_sql.TOP_CATEGORIES_BY_DEMOGRAPHIC,
    retail.demographic_favourites: retail_sql.DEMOGRAPHIC_FAVOURITES,
    retail.product_revenue_ranking: retail_sql.PRODUCT_REVENUE_RANKING,
    retail.products_bought_together: retail_sql.PRODUCTS_BOUGHT_TOGETHER,
    retail.frequent_category_sets: retail_sql.FREQUENT_CATEGORY_SETS,
    text.lines_containing_term: text_sql.LINES_CONTAINING_TERM,
    text.term_line_counts: text_sql.TERM_LINE_COUNTS,
    text.text_summary: text_sql.TEXT_SUMMARY,
    text.line_summary: text_sql.LINE_SUMMARY,
    text.max_words_per_line: text_sql.MAX_WORDS_PER_LINE,
    text.words_per_line: text_sql.WORDS_PER_LINE,
    text.word_occurrences: text_sql.WORD_OCCURRENCES,
    text.word_counts: text_sql.WORD_COUNTS,
    text.word_count_lookup: text_sql.WORD_COUNT_LOOKUP,
    staff.checked_employees: staff_sql.CHECKED_EMPLOYEES,
    staff.salary_rank_in_sector: staff_sql.SALARY_RANK_IN_SECTOR,
    staff.birth_year_peers: staff_sql.BIRTH_YEAR_PEERS,
    staff.faculty_average_salary: staff_sql.FACULTY_AVERAGE_SALARY,
    staff.salary_gap_to_next: staff_sql.SALARY_GAP_TO_NEXT,
    staff.sector_salary_summary: staff_sql.SECTOR_SALARY_SUMMARY,
    staff.salary_report: staff_sql.SALARY_REPORT,
    enrolment.students_with_electives: enrolment_sql.STUDENTS_WITH_ELECTIVES,
    enrolment.electives_with_students: enrolment_sql.ELECTIVES_WITH_STUDENTS,
    enrolment.enrolment_both_sides: enrolment_sql.ENROLMENT_FULL_JOIN,
    enrolment.enrolment_matched_pairs: enrolment_sql.ENROLMENT_INNER_JOIN,
    enrolment.course_enrolment_counts: enrolment_sql.COURSE_ENROLMENT_COUNTS,
    streaming.stream_goal_difference: football_sql.PAIRING_TOTALS,
    streaming.stream_unbeaten_periods: streaming_sql.UNBEATEN_PERIODS,
    streaming.stream_model_share: streaming_sql.MODEL_SHARE_FROM_LINES,
    streaming.stream_gender_spend_gap: retail_sql.GENDER_SPEND_GAP,
    streaming.stream_word_counts: text_sql.WORD_COUNTS,
    streaming.stream_hat_trick_alerts: streaming_sql.HAT_TRICK_ALERTS,
    streaming.stream_goals_with_matches: streaming_sql.GOALS_WITH_MATCHES,
    streaming.stream_monthly_tournament_totals: streaming_sql.MONTHLY_TOURNAMENT_TOTALS,
    streaming.stream_closed_month_totals: streaming_sql.CLOSED_MONTH_TOTALS,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(spark, request):
    """Return a future for each comparison on one dataset. They run concurrently, as small queries leave cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def compare(query):
        assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])

    limits = shrunken_limits(spark) if request.param == "odd" else nullcontext()
    with limits, ThreadPoolExecutor(max_workers=4) as pool:
        return {query: pool.submit(compare, query) for query in SQL_BY_QUERY}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
