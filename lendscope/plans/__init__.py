"""The analytics jobs. Each job takes DataFrames and parameters and returns a DataFrame;
each ``run_*`` function reads the tables under a folder and runs the job with its defaults."""
