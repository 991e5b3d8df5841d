"""tillroll: a Spark-native retail sales warehouse and analytics library.

Raw invoice lines (from spreadsheets or a transactional table) are cleaned,
modelled into a star schema (date, geography, product and customer
dimensions around an invoice-line sales fact), validated, stored, and
analysed with KPI views, Pareto revenue concentration, country and seasonal
breakdowns, churn risk, return rates and RFM customer segments.

Every operator is a function from DataFrames to a DataFrame, so plans stay
lazy and Catalyst sees the whole query.
"""

__version__ = "0.1.0"
