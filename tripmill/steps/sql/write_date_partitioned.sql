SELECT * FROM ${load_green_warehouse}
