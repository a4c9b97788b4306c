SELECT * EXCLUDE (m, ratio) FROM ($compared_growths)
