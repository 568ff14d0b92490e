"""Small invented tables with the edge cases the operators must handle.

All rows are made up for the tests. Dates use as_of = 2024-06-30 12:00:00.
"""

import io

import pandas as pd

AS_OF = "2024-06-30 12:00:00"

USERS = """id,create_date,user_role
1,2024-01-01 00:00:00,donor
2,2024-03-01 18:00:00,donor
3,2023-06-30 12:00:00,volunteer
4,not-a-date,donor
5,2024-06-30 18:00:00,admin
"""

PAYMENTS = """id,user_id,create_date,amount
1,1,2024-01-15 10:00:00,100
2,1,2024-02-01 09:00:00,50
3,1,2024-04-01 12:00:00,150
4,2,2024-03-31 12:00:00,200
5,2,2024-03-31 12:00:00,40
6,3,2024-01-31 23:59:59,500
7,3,2024-06-10 15:30:00,300
8,4,2024-02-10 08:00:00,
9,99,2024-04-20 00:00:00,60
10,,2024-06-11 00:00:00,25
11,3,not-a-date,10
"""

REQUESTS = """id,military_personnel_id,amount,description
1,10,1000,Need 'drone' urgently
2,11,500,"Need 'radio', and a 'drone'"
3,12,0,Потрібен 'ДРОН'
4,77,300,No quoted item
5,10,,
"""

PERSONNEL = """id,brigade_id
10,1
11,2
12,3
"""

BRIGADES = """id,name
1,North
2,North
3,South
"""

CAMPAIGNS = """id,request_id,accumulated,create_date
1,1,250,2024-05-01 09:00:00
2,2,750,2024-05-01 17:00:00
3,3,40,2024-05-03 00:00:00
4,88,999,2024-05-03 00:00:00
"""

REPORTS = """id,levy_id
1,1
2,1
3,3
4,55
"""

FEEDBACK = '''id,volunteer_id,reputation_score,text
1,1,5,"Good, good help!"
2,1,3,The help was not good
3,2,4,"Don't wait: ""very good"""
4,2,,Дякую
5,3,1,
'''

SCHEMAS = {
    "users": "id bigint, create_date string, user_role string",
    "payments": "id bigint, user_id bigint, create_date string, amount double",
    "requests": "id bigint, military_personnel_id bigint, amount double, description string",
    "personnel": "id bigint, brigade_id bigint",
    "brigades": "id bigint, name string",
    "campaigns": "id bigint, request_id bigint, accumulated double, create_date string",
    "reports": "id bigint, levy_id bigint",
    "feedback": "id bigint, volunteer_id bigint, reputation_score double, text string",
}
TEXT = {
    "users": USERS, "payments": PAYMENTS, "requests": REQUESTS, "personnel": PERSONNEL,
    "brigades": BRIGADES, "campaigns": CAMPAIGNS, "reports": REPORTS, "feedback": FEEDBACK,
}


def frame(spark, name):
    """The fixture table with text dates parsed (unparseable ones become null)."""
    from pyspark.sql import functions as F

    pdf = pd.read_csv(io.StringIO(TEXT[name]), dtype=str, keep_default_na=False)
    rows = [[None if v == "" else v for v in r] for r in pdf.itertuples(index=False)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in pdf.columns))
    fields = dict(x.split(" ") for x in SCHEMAS[name].split(", "))
    cols = [F.col(c).try_cast(t).alias(c) if t != "string" or c != "create_date" else F.col(c).try_cast("timestamp_ntz").alias(c)
            for c, t in fields.items()]
    if name == "requests":
        cols += [F.lit(None).cast("bigint").alias("brigade_id"), F.lit(None).cast("bigint").alias("user_id")]
    return df.select(*cols)
