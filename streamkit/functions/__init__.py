"""Column rules shared by the jobs: line splitting, number and text checks, record templates."""
