"""ratewise: ratings analytics and rating prediction as Spark DataFrame jobs.

The package turns a raw user-item rating log into a clean current-ratings
table, splits it reproducibly into train, test and validation, profiles
ratings, activity and genre tags, builds sparse rating matrices as tables,
fits regularised item and user effect models, and tunes and compares them
by RMSE.  Every operator takes and returns DataFrames and leaves physical
planning to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
