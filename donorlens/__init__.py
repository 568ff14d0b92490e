"""donorlens: donation and fundraising analytics as Spark DataFrame functions.

The library turns the exports of a charity platform (users, payments, equipment
requests, fundraising campaigns, campaign reports and volunteer feedback) into
donor statistics, KPI scorecards, trends and forecasts, retention cohorts,
segments, churn and next-gift predictions, demand and campaign-efficiency
reports, and sentiment and keyword summaries.

Every public function takes DataFrames (or a SparkSession and a data folder)
and returns a lazy DataFrame, so Catalyst plans each result as one job.
"""

__version__ = "0.1.0"
