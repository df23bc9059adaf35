SELECT airport_code,
  CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN
    'https://api.open-meteo.com/v1/forecast?latitude=' || COALESCE(CASE WHEN TRY_CAST(printf('%.0f', lat) AS DOUBLE) = lat THEN printf('%.0f', lat) END, CASE WHEN TRY_CAST(printf('%.1f', lat) AS DOUBLE) = lat THEN printf('%.1f', lat) END, CASE WHEN TRY_CAST(printf('%.2f', lat) AS DOUBLE) = lat THEN printf('%.2f', lat) END, CASE WHEN TRY_CAST(printf('%.3f', lat) AS DOUBLE) = lat THEN printf('%.3f', lat) END, CASE WHEN TRY_CAST(printf('%.4f', lat) AS DOUBLE) = lat THEN printf('%.4f', lat) END, CASE WHEN TRY_CAST(printf('%.5f', lat) AS DOUBLE) = lat THEN printf('%.5f', lat) END, CASE WHEN TRY_CAST(printf('%.6f', lat) AS DOUBLE) = lat THEN printf('%.6f', lat) END, CASE WHEN TRY_CAST(printf('%.7f', lat) AS DOUBLE) = lat THEN printf('%.7f', lat) END, CASE WHEN TRY_CAST(printf('%.8f', lat) AS DOUBLE) = lat THEN printf('%.8f', lat) END, CASE WHEN TRY_CAST(printf('%.9f', lat) AS DOUBLE) = lat THEN printf('%.9f', lat) END, CASE WHEN TRY_CAST(printf('%.10f', lat) AS DOUBLE) = lat THEN printf('%.10f', lat) END, CASE WHEN TRY_CAST(printf('%.11f', lat) AS DOUBLE) = lat THEN printf('%.11f', lat) END, CASE WHEN TRY_CAST(printf('%.12f', lat) AS DOUBLE) = lat THEN printf('%.12f', lat) END, CASE WHEN TRY_CAST(printf('%.13f', lat) AS DOUBLE) = lat THEN printf('%.13f', lat) END, CASE WHEN TRY_CAST(printf('%.14f', lat) AS DOUBLE) = lat THEN printf('%.14f', lat) END, CASE WHEN TRY_CAST(printf('%.15f', lat) AS DOUBLE) = lat THEN printf('%.15f', lat) END, CASE WHEN TRY_CAST(printf('%.16f', lat) AS DOUBLE) = lat THEN printf('%.16f', lat) END, CASE WHEN TRY_CAST(printf('%.17f', lat) AS DOUBLE) = lat THEN printf('%.17f', lat) END) || '&longitude=' || COALESCE(CASE WHEN TRY_CAST(printf('%.0f', lon) AS DOUBLE) = lon THEN printf('%.0f', lon) END, CASE WHEN TRY_CAST(printf('%.1f', lon) AS DOUBLE) = lon THEN printf('%.1f', lon) END, CASE WHEN TRY_CAST(printf('%.2f', lon) AS DOUBLE) = lon THEN printf('%.2f', lon) END, CASE WHEN TRY_CAST(printf('%.3f', lon) AS DOUBLE) = lon THEN printf('%.3f', lon) END, CASE WHEN TRY_CAST(printf('%.4f', lon) AS DOUBLE) = lon THEN printf('%.4f', lon) END, CASE WHEN TRY_CAST(printf('%.5f', lon) AS DOUBLE) = lon THEN printf('%.5f', lon) END, CASE WHEN TRY_CAST(printf('%.6f', lon) AS DOUBLE) = lon THEN printf('%.6f', lon) END, CASE WHEN TRY_CAST(printf('%.7f', lon) AS DOUBLE) = lon THEN printf('%.7f', lon) END, CASE WHEN TRY_CAST(printf('%.8f', lon) AS DOUBLE) = lon THEN printf('%.8f', lon) END, CASE WHEN TRY_CAST(printf('%.9f', lon) AS DOUBLE) = lon THEN printf('%.9f', lon) END, CASE WHEN TRY_CAST(printf('%.10f', lon) AS DOUBLE) = lon THEN printf('%.10f', lon) END, CASE WHEN TRY_CAST(printf('%.11f', lon) AS DOUBLE) = lon THEN printf('%.11f', lon) END, CASE WHEN TRY_CAST(printf('%.12f', lon) AS DOUBLE) = lon THEN printf('%.12f', lon) END, CASE WHEN TRY_CAST(printf('%.13f', lon) AS DOUBLE) = lon THEN printf('%.13f', lon) END, CASE WHEN TRY_CAST(printf('%.14f', lon) AS DOUBLE) = lon THEN printf('%.14f', lon) END, CASE WHEN TRY_CAST(printf('%.15f', lon) AS DOUBLE) = lon THEN printf('%.15f', lon) END, CASE WHEN TRY_CAST(printf('%.16f', lon) AS DOUBLE) = lon THEN printf('%.16f', lon) END, CASE WHEN TRY_CAST(printf('%.17f', lon) AS DOUBLE) = lon THEN printf('%.17f', lon) END)
    || '&current=temperature_2m,relative_humidity_2m,precipitation,weather_code,wind_speed_10m&timezone=auto' END AS url
FROM weather_stations
