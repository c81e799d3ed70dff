"""Jobs over a folder of input tables: each takes (spark, root) and returns a DataFrame.

``root`` holds one Parquet source per table (order_lines, order_records,
store_regions, store_profiles, region_coords, holidays, weather_archive,
weather_forecasts). Jobs that publish or maintain tables write them under
the session's shared output folder (see ``shelfcast.session``) and return
what they wrote, read back.
"""
