"""The load jobs, reports and analyses of the warehouse."""
