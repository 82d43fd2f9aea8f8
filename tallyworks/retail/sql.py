"""DuckDB SQL that states, in the plainest form, what the retail queries return. The tests compare them."""

PURCHASES_WITH_HEADINGS = """
FROM purchases AS exported(User_ID, Product_ID, Gender, Age, Occupation, City_Category,
                           Stay_In_Current_City_Years, Marital_Status, Product_Category, Purchase)
"""

CUSTOMER_AVERAGE_SPEND = """
SELECT user_id, occupation, city_category, avg(purchase) AS avg_purchase
FROM purchases WHERE marital_status = 0 GROUP BY ALL
"""

TOP_SPENDING_OCCUPATIONS = """
SELECT city_category, occupation, count(*) AS sales, avg(purchase) AS avg_purchase
FROM purchases
WHERE marital_status = 0 AND city_category IS NOT NULL AND occupation IS NOT NULL AND purchase IS NOT NULL
GROUP BY city_category, occupation
QUALIFY avg_purchase = max(avg_purchase) OVER (PARTITION BY city_category)
"""

GENDER_SPEND_GAP = """
SELECT age, city_category, avg(purchase) FILTER (gender = 'M') AS male_avg,
       avg(purchase) FILTER (gender = 'F') AS female_avg, male_avg - female_avg AS gap
FROM purchases WHERE marital_status = 0 GROUP BY age, city_category
"""

GENDER_SPEND_GAP_MATCHED = """
WITH means AS (
    SELECT age, city_category, gender, avg(purchase) AS mean FROM purchases WHERE marital_status = 0 GROUP BY ALL)
SELECT age, city_category, men.mean AS male_avg, women.mean AS female_avg, men.mean - women.mean AS gap
FROM means AS men JOIN means AS women USING (age, city_category) WHERE men.gender = 'M' AND women.gender = 'F'
"""

SEGMENTS_WHERE_MEN_SPEND_MORE = f"""
WITH gaps AS ({GENDER_SPEND_GAP_MATCHED})
SELECT * FROM gaps
WHERE if(EXISTS (FROM gaps WHERE gap > 0), gap > 0, gap = (SELECT max(gap) FROM gaps))
"""

DEMOGRAPHIC_SPEND_SUBTOTALS = """
SELECT grouping(age, gender, city_category)::INTEGER AS rolled_up, age, gender, city_category,
       count(*) AS sales, count(DISTINCT user_id) AS customers,
       sum(purchase)::BIGINT AS total_purchase, avg(purchase) AS avg_purchase
FROM purchases GROUP BY CUBE (age, gender, city_category) HAVING count(*) > 0
"""

CUSTOMER_PROFILES = """
WITH favourites AS (
    SELECT user_id, product_category AS favourite_category
    FROM purchases WHERE product_category IS NOT NULL GROUP BY user_id, product_category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_category) = 1)
SELECT user_id, count(*) AS sales, sum(purchase)::BIGINT AS total_purchase, avg(purchase) AS avg_purchase,
       count(DISTINCT product_id) AS products, favourite_category
FROM purchases LEFT JOIN favourites USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""


def _build_most_frequent_query(columns: str, within: str, name: str) -> str:
    return f"""
    SELECT {columns}, count(*) AS {name} FROM purchases GROUP BY {columns}
    QUALIFY {name} = max({name}) OVER (PARTITION BY {within})
    """


TOP_SEGMENTS_PER_PRODUCT = _build_most_frequent_query(
    "product_id, age, city_category", "product_id", "sales"
)

TOP_SEGMENTS_PER_KNOWN_PRODUCT = (
    f"SELECT * FROM ({TOP_SEGMENTS_PER_PRODUCT}) WHERE product_id IS NOT NULL"
)

PRODUCT_COUNTS_BY_DEMOGRAPHIC = """
SELECT occupation, product_id, gender, count(*) AS sales FROM purchases GROUP BY ALL
"""

TOP_PRODUCTS_BY_DEMOGRAPHIC = _build_most_frequent_query(
    "occupation, product_id, gender", "occupation, gender", "product_sales"
)

TOP_PRODUCTS_LABELLED = f"""
SELECT * REPLACE (if(gender = 'F', 'Zene', 'Muskarci') AS gender) FROM ({TOP_PRODUCTS_BY_DEMOGRAPHIC})
"""

TOP_PRODUCT_SINGLE_WINNER = f"""
SELECT occupation, gender, product_id, product_sales FROM ({TOP_PRODUCTS_BY_DEMOGRAPHIC})
QUALIFY row_number() OVER (PARTITION BY occupation, gender ORDER BY product_id NULLS FIRST) = 1
"""

TOP_CATEGORIES_BY_DEMOGRAPHIC = _build_most_frequent_query(
    "occupation, gender, product_category", "occupation, gender", "category_sales"
)

DEMOGRAPHIC_FAVOURITES = f"""
SELECT * FROM ({TOP_CATEGORIES_BY_DEMOGRAPHIC}) JOIN ({TOP_PRODUCTS_BY_DEMOGRAPHIC}) USING (occupation, gender)
"""

PRODUCT_REVENUE_RANKING = """
SELECT product_id, revenue, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       sum(revenue) OVER (ORDER BY revenue DESC) / nullif(sum(revenue) OVER (), 0) * 100 AS running_share_pct
FROM (SELECT product_id, sum(purchase)::BIGINT AS revenue
      FROM purchases WHERE product_id IS NOT NULL AND purchase IS NOT NULL GROUP BY product_id)
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH bought AS (SELECT DISTINCT user_id, product_id FROM purchases),
pairs AS (
    SELECT one.product_id, other.product_id AS other_product_id, count(*) AS shared_buyers
    FROM bought AS one JOIN bought AS other USING (user_id) WHERE one.product_id <> other.product_id GROUP BY ALL)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, other_product_id)::INTEGER AS place,
       other_product_id, shared_buyers
FROM pairs QUALIFY place <= 5
"""

FREQUENT_CATEGORY_SETS = """
WITH RECURSIVE bought AS (
    SELECT DISTINCT user_id, product_category
    FROM purchases WHERE user_id IS NOT NULL AND product_category IS NOT NULL),
covered AS (
    SELECT DISTINCT user_id, []::INTEGER[] AS members FROM bought
    UNION ALL
    SELECT user_id, list_append(members, product_category) AS larger
    FROM covered JOIN bought USING (user_id) WHERE len(members) = 0 OR product_category > members[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) * 20 >= (SELECT count(DISTINCT user_id) FROM bought))
SELECT array_to_string(members, ',') AS categories, len(members)::INTEGER AS set_size, count(*) AS customers
FROM covered WHERE len(members) > 0 GROUP BY members
"""

PURCHASES_THROUGH_CSV = """
SELECT * REPLACE (
    nullif(product_id, '') AS product_id, nullif(gender, '') AS gender, nullif(age, '') AS age,
    nullif(city_category, '') AS city_category,
    nullif(stay_in_current_city_years, '') AS stay_in_current_city_years)
FROM purchases
"""

RETAIL_REPORTS = f"""
SELECT report, user_id, occupation, gender, age, city_category, product_id, product_category,
       figure::DOUBLE AS figure
FROM (
    SELECT 'customer_spend' AS report, *, avg_purchase AS figure FROM ({CUSTOMER_AVERAGE_SPEND})
    UNION ALL BY NAME
    SELECT 'product_segment' AS report, *, sales AS figure FROM ({TOP_SEGMENTS_PER_PRODUCT})
    UNION ALL BY NAME
    SELECT 'favourite_product' AS report, *, product_sales AS figure FROM ({TOP_PRODUCTS_BY_DEMOGRAPHIC})
    UNION ALL BY NAME
    SELECT 'favourite_category' AS report, *, category_sales AS figure FROM ({TOP_CATEGORIES_BY_DEMOGRAPHIC})
    UNION ALL BY NAME
    SELECT 'gender_gap' AS report, *, gap AS figure FROM ({GENDER_SPEND_GAP}))
"""
