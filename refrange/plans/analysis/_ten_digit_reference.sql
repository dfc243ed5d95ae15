-- An expression: the grid reference of easting and northing to the metre, or null off the grid.
CASE WHEN easting >= 0 AND easting < 700000 AND northing >= 0 AND northing < 1300000 THEN
    ['ST', 'NO', 'HJ'][northing // 500000 + 1][easting // 500000 + 1] ||
    ['VWXYZ', 'QRSTU', 'LMNOP', 'FGHJK', 'ABCDE'][northing // 100000 % 5 + 1][easting // 100000 % 5 + 1] ||
    printf('%05d%05d', easting % 100000, northing % 100000)
END
